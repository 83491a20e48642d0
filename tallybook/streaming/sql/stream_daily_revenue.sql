-- uses: ledger_rows
SELECT
    day,
    plan_segment,
    sum(orders)::BIGINT AS total_transactions,
    sum(paid)::DECIMAL(18, 2) AS cash,
    sum(refunded)::DECIMAL(18, 2) AS refunds,
    sum(paid - refunded)::DECIMAL(18, 2) AS net_cash
FROM (
    SELECT
        subscribed_date AS day, plan_segment,
        1 AS orders, if(trial_check = 'PAID', total_amt, 0) AS paid, 0 AS refunded
    FROM ledger_rows
    WHERE order_status IN ('Confirmed', 'Completed')
    UNION ALL
    SELECT refund_date, plan_segment, 0, 0, refund_amount
    FROM ledger_rows
    WHERE refund_amount > 0 AND refund_date IS NOT NULL
)
JOIN tracked_segments USING (plan_segment)
GROUP BY day, plan_segment
