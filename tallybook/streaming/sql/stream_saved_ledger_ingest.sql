-- given: saved_ledger = distinct_saved_rows
-- uses: saved_ledger_load
SELECT
    CASE
        WHEN order_identifier IS NULL THEN 'no_order'
        WHEN subscribed_date IS NULL THEN 'bad_date'
        ELSE 'accepted'
    END AS outcome,
    date_trunc('month', subscribed_date)::DATE AS order_month,
    count(*) AS row_count,
    sum(total_amt)::DECIMAL(18, 2) AS total_amt
FROM saved_ledger_load
GROUP BY ALL
