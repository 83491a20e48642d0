-- uses: clean_subscriptions, renewal_pool
SELECT check_name, whole::DECIMAL(18, 2) AS whole, parts::DECIMAL(18, 2) AS parts, whole = parts AS holds
FROM (
    SELECT
        'order_types' AS check_name,
        count(*) AS whole,
        count(*) FILTER (subscription_type IN ('Trial', 'New Subscription', 'Renewal')) AS parts
    FROM clean_rows
    UNION ALL
    SELECT 'one_new_per_subscription', count(DISTINCT subscription_id), count(*)
    FROM clean_rows
    WHERE subscription_type = 'New Subscription'
    UNION ALL
    SELECT 'active_or_not', count(*), count(*) FILTER (curr_status IN ('Active', 'In-Active')) FROM clean_subscriptions
    UNION ALL
    SELECT 'renewal_states', count(*), count(*) + count(*) FILTER (has_churned AND has_renewed) FROM renewal_pool
    UNION ALL
    SELECT 'segment_cash', coalesce(sum(total_amt), 0), coalesce(sum(total_amt) FILTER (segment_order > 0), 0)
    FROM clean_rows
    LEFT JOIN tracked_segments USING (plan_segment)
    WHERE trial_check = 'PAID'
)
