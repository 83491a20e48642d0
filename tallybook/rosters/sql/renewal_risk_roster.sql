-- uses: clean_rows
SELECT subscription_id, user_id, plan_segment, risk, access_end, days_left, last_payment
FROM (
    SELECT
        subscription_id, user_id, plan_segment, access_end,
        (access_end - DATE '2026-06-18')::INTEGER AS days_left,
        CASE
            WHEN paid_till <= end_date THEN 'grace'
            WHEN end_date IS NULL AND days_left <= 14 THEN 'due_14'
            WHEN end_date IS NULL AND days_left <= 30 THEN 'due_30'
        END AS risk,
        last(total_amt ORDER BY subscribed_date, subscribed_time, order_identifier) AS last_payment
    FROM clean_rows
    WHERE trial_check = 'PAID' AND access_end > DATE '2026-06-17'
    GROUP BY subscription_id, user_id, plan_segment, paid_till, end_date, access_end
)
WHERE risk IS NOT NULL
