-- uses: active_snapshots, tracked_segments
WITH bases AS (
    SELECT
        population,
        month_start,
        CASE population
            WHEN 'paid' THEN count(*) FILTER (plan_segment <> 'Free Monthly')
            WHEN 'free_users' THEN count(DISTINCT user_id) FILTER (plan_segment = 'Free Monthly')
            ELSE count(*) FILTER (plan_segment = population)
        END AS base
    FROM (
        SELECT *, unnest((SELECT list(plan_segment) || ['paid', 'free_users'] FROM tracked_segments)) AS population
        FROM months_of_year
    )
    LEFT JOIN active_snapshots ON snapshot_date = month_start
    GROUP BY population, month_start
),
renewed AS (
    SELECT 'paid' AS population, month_start, count(DISTINCT subscription_id) AS renewing
    FROM months_of_year
    LEFT JOIN clean_rows
        ON date_trunc('month', subscribed_date) = month_start
        AND subscription_type = 'Renewal'
        AND subscribed_date <= DATE '2026-06-17'
    GROUP BY month_start
)
SELECT
    population,
    month_start AS snapshot_date,
    base,
    avg(base) OVER (PARTITION BY population ORDER BY month_start) AS mean_base,
    renewing,
    round_even(renewing * 10000 / nullif(base, 0), 0) / 10000 AS renewal_share
FROM bases
LEFT JOIN renewed USING (population, month_start)
