-- Ledger rows without user details, before the product filter.
-- uses: access_status, order_lifecycle, device_platform
SELECT
    p.product, o.order_identifier, o.order_status, s.user_id, s.subscription_id, p.subscription_name, p.duration,
    if(p.subscription_name = 'Free', 'Free Monthly', p.subscription_name || ' ' || p.duration) AS plan_segment,
    o.price AS subscription_amt, o.discount, o.total_amt,
    coalesce(o.refund_amount, 0)::DECIMAL(18, 2) AS refund_amount,
    CASE
        WHEN o.total_amt > 0 AND p.duration = 'Monthly' THEN o.total_amt
        WHEN o.total_amt > 0 AND p.duration = 'Yearly' THEN ((o.total_amt * 100)::BIGINT + 6) // 12 * 0.01
        ELSE 0
    END::DECIMAL(18, 2) AS mrr_amount,
    if(p.subscription_name = 'Free', 'FREE', if(o.total_amt > 0, 'PAID', 'TRIAL')) AS trial_check,
    timezone('America/Los_Angeles', timezone('UTC', o.order_ts))::DATE AS subscribed_date,
    strftime(timezone('America/Los_Angeles', timezone('UTC', o.order_ts)), '%H:%M:%S') AS subscribed_time,
    timezone('America/Los_Angeles', timezone('UTC', o.refund_ts))::DATE AS refund_date,
    a.paid_till, a.end_date, a.access_end, a.curr_status, o.payment_ref, o.refund_ref, o.refund_reason,
    coalesce(l.subscription_type, 'Renewal') AS subscription_type,
    coalesce(d.device_type, 'BROWSER_DESKTOP') AS device_type,
    coalesce(d.platform, 'Web') AS platform,
    d.platform_label
FROM subscriptions s
JOIN plans p ON p.plan_id = s.plan_id
JOIN access_status a ON a.subscription_id = s.subscription_id
LEFT JOIN billing_orders o ON o.subscription_id = s.subscription_id
LEFT JOIN order_lifecycle l ON l.order_identifier = o.order_identifier
LEFT JOIN device_platform d ON d.order_identifier = o.order_identifier
