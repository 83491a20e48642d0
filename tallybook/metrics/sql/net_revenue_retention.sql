-- uses: saved_mrr_by_month
SELECT
    later.first_month AS cohort_month,
    date_diff('month', later.first_month, later.month)::INTEGER AS months_after,
    count(*) AS cohort_size,
    count(*) FILTER (later.amount > 0) AS paying,
    sum(opening.amount)::DECIMAL(18, 2) AS starting_mrr,
    sum(later.amount)::DECIMAL(18, 2) AS mrr,
    round_even((mrr * 1000000)::BIGINT / (starting_mrr * 100)::BIGINT, 0) / 10000 AS net_retention,
    round_even((sum(least(later.amount, opening.amount)) * 1000000)::BIGINT / (starting_mrr * 100)::BIGINT, 0) / 10000
        AS gross_retention
FROM saved_mrr_by_month later
JOIN saved_mrr_by_month opening ON opening.subscription_id = later.subscription_id AND opening.month = later.first_month
GROUP BY later.first_month, later.month
