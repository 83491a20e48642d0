-- uses: clean_subscriptions
WITH payers AS (
    SELECT
        plan_segment,
        access_end <= DATE '2026-06-17' AS is_lost,
        greatest(least(access_end, DATE '2026-06-17') - first_paid_date, 0) AS days
    FROM clean_subscriptions
    WHERE first_paid_date <= DATE '2026-06-17' AND access_end IS NOT NULL
),
steps AS (
    SELECT
        plan_segment,
        tenure_days,
        count(*) FILTER (days >= tenure_days) AS at_risk,
        count(*) FILTER (days = tenure_days AND is_lost) AS lost
    FROM (SELECT DISTINCT plan_segment, days::INTEGER AS tenure_days FROM payers WHERE is_lost)
    JOIN payers USING (plan_segment)
    GROUP BY plan_segment, tenure_days
)
SELECT *, product(1 - lost / at_risk) OVER (PARTITION BY plan_segment ORDER BY tenure_days) AS survival
FROM steps
