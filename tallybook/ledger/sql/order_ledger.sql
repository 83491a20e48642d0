-- uses: ledger_rows, user_profile, latest_contact
SELECT
    order_identifier, order_status, l.user_id, full_name, email_id, contact_number, city, state, zip_code,
    subscription_name, duration, plan_segment, subscription_amt, discount, total_amt, refund_amount, mrr_amount,
    trial_check, subscribed_date, subscribed_time, paid_till, end_date, curr_status, subscription_id, customer_ref,
    payment_ref, subscription_type, refund_date, refund_ref, refund_reason, device_type, platform
FROM ledger_rows l
LEFT JOIN user_profile u ON u.user_id = l.user_id
LEFT JOIN latest_contact c ON c.user_id = u.user_id
