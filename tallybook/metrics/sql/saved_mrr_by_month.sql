-- From the saved ledger: what each subscription was worth at every month end since it first had a value.
-- uses: saved_clean_rows, saved_access_by_day
WITH worth AS (
    SELECT
        a.subscription_id,
        date_trunc('month', check_date)::DATE AS month,
        last(mrr_amount ORDER BY subscribed_date, order_identifier NULLS FIRST, mrr_amount) AS amount
    FROM saved_access_by_day a
    JOIN saved_clean_rows r ON r.subscription_id = a.subscription_id AND subscribed_date <= check_date
    WHERE check_date <= DATE '2026-05-31' AND a.plan_segment <> 'Free Monthly' AND mrr_amount > 0
    GROUP BY ALL
),
timelines AS (
    SELECT
        subscription_id,
        min(month) AS first_month,
        unnest(generate_series(first_month, DATE '2026-05-01', INTERVAL 1 MONTH))::DATE AS month
    FROM worth
    GROUP BY subscription_id
)
SELECT subscription_id, first_month, month, coalesce(amount, 0) AS amount
FROM timelines
LEFT JOIN worth USING (subscription_id, month)
