-- uses: clean_subscriptions
SELECT
    plan_segment,
    cohort_month,
    months_after,
    count(*) AS cohort_size,
    count(*) FILTER (access_end >= cohort_month + to_months(months_after)) AS retained,
    round_even(retained * 10000 / cohort_size, 0) / 10000 AS retention_rate
FROM (
    SELECT
        *,
        date_trunc('month', first_paid_date)::DATE AS cohort_month,
        unnest(generate_series(1, date_diff('month', first_paid_date, DATE '2026-06-01')))::INTEGER AS months_after
    FROM clean_subscriptions
)
GROUP BY plan_segment, cohort_month, months_after
