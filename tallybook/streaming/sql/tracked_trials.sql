-- uses: order_lifecycle
SELECT
    subscription_id,
    min(order_ts) AS trial_ts,
    min(order_ts) FILTER (total_amt > 0) AS first_paid_ts,
    count(*) FILTER (total_amt > 0) AS paid_orders,
    paid_orders > 0 AS converted
FROM billing_orders
JOIN order_lifecycle USING (order_identifier, subscription_id)
WHERE order_status IN ('Confirmed', 'Completed')
GROUP BY subscription_id
HAVING bool_or(subscription_type = 'Trial')
