-- uses: order_ledger
SELECT
    date_trunc('month', subscribed_date)::DATE AS order_month,
    count(*) AS ledger_rows,
    count(DISTINCT subscription_id) AS unique_subs,
    count(DISTINCT user_id) AS unique_users,
    coalesce(sum(total_amt), 0)::DECIMAL(18, 2) AS total_amt,
    sum(refund_amount)::DECIMAL(18, 2) AS refund_amount,
    count(contact_number) AS rows_with_phone
FROM order_ledger
GROUP BY order_month
