-- uses: clean_subscriptions
SELECT roster, subscription_id, user_id, plan_segment, paid_till, curr_status
FROM (
    SELECT 'active_now' AS roster, * FROM clean_subscriptions WHERE access_end > DATE '2026-06-17'
    UNION ALL
    SELECT 'active_at_month_start', * FROM clean_subscriptions
    WHERE start_date <= DATE '2026-05-31' AND access_end > DATE '2026-05-31'
)
