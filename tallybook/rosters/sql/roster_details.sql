-- What a roster shows of a subscription's latest order and latest trial order.
-- uses: latest_order, order_ledger
SELECT
    kind, l.subscription_id, l.user_id, full_name, email_id, contact_number, l.plan_segment, l.platform, l.device_type
FROM latest_order
JOIN order_ledger l USING (order_identifier)
