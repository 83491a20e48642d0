-- Each order's place in its subscription's history.
SELECT
    order_identifier,
    subscription_id,
    CASE
        WHEN order_ts = min(order_ts) FILTER (settled) OVER history
            THEN if(price > 0 AND discount = price AND total_amt = 0, 'Trial', 'New Subscription')
        WHEN total_amt <= 0 OR min(order_ts) FILTER (settled AND total_amt > 0) OVER history < order_ts THEN 'Renewal'
        ELSE 'New Subscription'
    END AS subscription_type
FROM (SELECT *, order_status IN ('Confirmed', 'Completed') AS settled FROM billing_orders)
WINDOW history AS (PARTITION BY subscription_id)
