-- Cash by order month and refunds by refund month.
-- uses: clean_rows, scoped_rows
SELECT date_trunc('month', day)::DATE AS month, sum(cash) AS cash, sum(refunds) AS refunds
FROM (
    SELECT subscribed_date AS day, total_amt AS cash, 0 AS refunds FROM clean_rows WHERE trial_check = 'PAID'
    UNION ALL
    SELECT refund_date, 0, refund_amount FROM scoped_rows WHERE refund_amount > 0 AND refund_date IS NOT NULL
)
GROUP BY ALL
