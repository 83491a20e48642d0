-- uses: paying_populations, tracked_segments
WITH members AS (
    SELECT population, subscription_id AS member, start_date, start_date + 1 AS first_day, access_end AS last_day
    FROM paying_populations
    UNION ALL
    SELECT 'free', user_id, subscribed_date, subscribed_date, paid_till - 1 FROM clean_rows WHERE trial_check = 'FREE'
),
cells AS (
    SELECT
        population,
        unnest(['ytd', 'lifetime']) AS period,
        unnest([DATE '2026-01-01', date_trunc('month', min(start_date))]) AS first_month
    FROM (SELECT unnest(['paid', 'free']) AS population UNION ALL SELECT plan_segment FROM tracked_segments)
    LEFT JOIN members USING (population)
    GROUP BY population
),
counts AS (
    SELECT c.population, period, month, count(DISTINCT member) AS active
    FROM (SELECT *, unnest(generate_series(first_month, DATE '2026-06-01', INTERVAL 1 MONTH)) AS month FROM cells) c
    LEFT JOIN members m ON m.population = c.population AND month BETWEEN first_day AND last_day
    GROUP BY ALL
)
SELECT population, period, coalesce(round_even(avg(active), 0), 0)::BIGINT AS average_base
FROM cells
LEFT JOIN counts USING (population, period)
GROUP BY ALL
