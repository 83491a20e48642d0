-- uses: clean_rows
SELECT
    order_identifier,
    min(order_identifier) OVER submission AS original_identifier,
    r.subscription_id,
    user_id,
    subscribed_date,
    count(*) OVER submission AS group_size,
    r.total_amt AS overstated_cash
FROM clean_rows r
JOIN billing_orders USING (order_identifier)
WHERE trial_check = 'PAID'
WINDOW submission AS (
    PARTITION BY r.subscription_id, r.total_amt, client_platform, client_browser, date_trunc('second', order_ts)
)
QUALIFY order_identifier <> original_identifier
