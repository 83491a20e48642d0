-- uses: saved_clean_rows
WITH dated AS (
    SELECT *, subscribed_date < DATE '2026-06-01' AS earlier FROM saved_clean_rows WHERE subscribed_date IS NOT NULL
),
lost AS (
    SELECT subscription_id
    FROM dated
    GROUP BY subscription_id
    HAVING bool_or(trial_check = 'PAID')
        AND max(subscribed_date) BETWEEN DATE '2026-06-01' AND DATE '2026-06-17'
        AND last(curr_status ORDER BY subscribed_date, curr_status) FILTER (curr_status IS NOT NULL) = 'In-Active'
)
SELECT
    count(DISTINCT subscription_id) FILTER (curr_status = 'Active') AS active_now,
    count(DISTINCT subscription_id) FILTER (curr_status = 'Active' AND earlier) AS active_at_month_start,
    (SELECT count(*) FROM lost) AS churn_events,
    count(DISTINCT user_id) FILTER (trial_check = 'FREE' AND earlier) AS free_base,
    count(DISTINCT user_id) FILTER (
        trial_check = 'PAID'
        AND subscribed_date BETWEEN DATE '2026-06-01' AND DATE '2026-06-17'
        AND user_id IN (SELECT user_id FROM dated WHERE trial_check = 'FREE' AND earlier)
    ) AS free_converted
FROM dated
