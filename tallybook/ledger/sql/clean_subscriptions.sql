-- One row per subscription with a clean row.
-- uses: clean_rows
SELECT
    subscription_id, user_id, plan_segment, paid_till, end_date, access_end, curr_status,
    min(subscribed_date) AS start_date,
    min(subscribed_date) FILTER (trial_check = 'PAID') AS first_paid_date,
    min(subscribed_date) FILTER (subscription_type = 'Trial') AS trial_start
FROM clean_rows
GROUP BY ALL
