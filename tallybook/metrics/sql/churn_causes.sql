-- uses: clean_subscriptions
SELECT
    plan_segment,
    date_trunc('month', access_end)::DATE AS month,
    count(*) AS lost,
    count(*) FILTER (end_date < paid_till) AS cancelled,
    count(*) FILTER (end_date >= paid_till) AS renewal_failed,
    count(*) FILTER (end_date IS NULL) AS expired,
    round_even(renewal_failed * 10000 / lost, 0) / 10000 AS involuntary_share
FROM clean_subscriptions
WHERE first_paid_date IS NOT NULL AND access_end <= DATE '2026-06-17'
GROUP BY plan_segment, month
