-- uses: scoped_rows
SELECT
    order_identifier, subscription_id, email_id, order_status, subscribed_date,
    total_amt AS original_amount, refund_amount AS refunded
FROM scoped_rows
LEFT JOIN user_accounts USING (user_id)
WHERE order_status IN ('Cancelled', 'Refund') AND subscribed_date BETWEEN DATE '2026-06-01' AND DATE '2026-06-17'
