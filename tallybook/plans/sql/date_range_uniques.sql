-- Distinct counts straight from the orders, for some lengths of time up to each month's 17th.
-- uses: clean_rows, tracked_segments
WITH ranges AS (
    SELECT day::DATE - length + 1 AS first_day, day::DATE AS last_day, segment
    FROM generate_series(DATE '2023-01-17', DATE '2026-06-17', INTERVAL 1 MONTH) AS ends(day),
        (VALUES (1), (7), (17), (90), (365)) AS lengths(length),
        (SELECT plan_segment FROM tracked_segments UNION ALL SELECT 'Overall') AS segments(segment)
)
SELECT
    first_day, last_day, segment,
    count(DISTINCT user_id) FILTER (segment IN ('Overall', plan_segment)) AS unique_users,
    count(DISTINCT subscription_id) FILTER (segment IN ('Overall', plan_segment)) AS unique_subs,
    count(subscription_id) FILTER (segment IN ('Overall', plan_segment)) AS total_transactions
FROM ranges
LEFT JOIN clean_rows ON subscribed_date BETWEEN first_day AND last_day
GROUP BY first_day, last_day, segment
