-- uses: ledger_rows
SELECT
    order_identifier, subscription_id, subscribed_date, subscribed_time, refund_date,
    trial_check, plan_segment, mrr_amount
FROM ledger_rows
WHERE order_identifier IS NOT NULL
