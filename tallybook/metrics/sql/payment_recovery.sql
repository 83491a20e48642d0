-- uses: clean_subscriptions
WITH changes AS (
    SELECT
        subscription_id,
        row_number() OVER (ORDER BY change_ts, change_id) AS place,
        timezone('America/Los_Angeles', timezone('UTC', change_ts))::DATE AS day,
        timezone('America/Los_Angeles', timezone('UTC', paid_till_ts))::DATE AS paid_till,
        timezone('America/Los_Angeles', timezone('UTC', end_ts))::DATE AS end_date
    FROM (SELECT DISTINCT * FROM subscription_changes WHERE change_type <> 'delete')
),
failures AS (
    SELECT *
    FROM changes
    WHERE paid_till <= end_date
    QUALIFY row_number() OVER (PARTITION BY subscription_id, paid_till ORDER BY place) = 1
),
payments AS (
    SELECT f.subscription_id, f.place, f.day AS failed_on, min(c.place) AS paid_at, min_by(c.day, c.place) AS paid_on
    FROM failures f
    LEFT JOIN changes c ON c.subscription_id = f.subscription_id AND c.place > f.place AND c.paid_till > f.paid_till
    GROUP BY ALL
),
outcomes AS (
    SELECT p.*, paid_on <= max(c.end_date) AS in_time
    FROM payments p
    JOIN changes c ON c.subscription_id = p.subscription_id AND c.place >= p.place AND (c.place < paid_at) IS NOT FALSE
    GROUP BY p.subscription_id, p.place, failed_on, paid_at, paid_on
)
SELECT
    plan_segment,
    date_trunc('month', failed_on)::DATE AS month,
    count(*) AS failed_renewals,
    count(*) FILTER (in_time) AS recovered,
    count(*) FILTER (NOT in_time) AS paid_late,
    count(*) FILTER (paid_on IS NULL) AS unpaid,
    round_even(recovered * 10000 / failed_renewals, 0) / 10000 AS recovery_rate,
    avg(paid_on - failed_on) FILTER (in_time) AS mean_days,
    median(paid_on - failed_on) FILTER (in_time) AS median_days
FROM outcomes
JOIN clean_subscriptions USING (subscription_id)
WHERE first_paid_date < failed_on
GROUP BY plan_segment, month
