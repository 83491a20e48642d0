-- The exact counts that the rolling user estimates approximate.
-- uses: clean_rows, days_of_history
SELECT day, segment, count(DISTINCT user_id) AS unique_users, count(user_id) AS total_transactions
FROM (
    SELECT day, unnest((SELECT list(plan_segment) || ['Overall'] FROM tracked_segments)) AS segment FROM days_of_history
)
LEFT JOIN (
    SELECT day, unnest(['Overall', plan_segment]) AS segment, user_id
    FROM days_of_history
    JOIN clean_rows ON subscribed_date BETWEEN day - 29 AND day
) USING (day, segment)
GROUP BY ALL
