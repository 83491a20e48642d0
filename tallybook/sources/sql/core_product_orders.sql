-- The core product's orders with their subscription's user and plan.
SELECT
    order_identifier, order_status, order_ts, total_amt, coalesce(refund_amount, 0) AS refund_amount, refund_reason,
    subscription_id, user_id, subscription_name, duration
FROM billing_orders
JOIN subscriptions USING (subscription_id)
JOIN plans USING (plan_id)
WHERE product = 'core'
