-- The extract's orders against the changed ones, by a full outer join.
-- uses: order_changes_merge
SELECT
    order_identifier,
    if(b.order_identifier IS NULL, 'added', if(a.order_identifier IS NULL, 'removed', 'changed')) AS change,
    if(change = 'changed', concat_ws(
        ',',
        if(b.subscription_id IS DISTINCT FROM a.subscription_id, 'subscription_id', NULL),
        if(b.order_status IS DISTINCT FROM a.order_status, 'order_status', NULL),
        if(b.order_ts IS DISTINCT FROM a.order_ts, 'order_ts', NULL),
        if(b.price IS DISTINCT FROM a.price, 'price', NULL),
        if(b.discount IS DISTINCT FROM a.discount, 'discount', NULL),
        if(b.total_amt IS DISTINCT FROM a.total_amt, 'total_amt', NULL),
        if(b.refund_amount IS DISTINCT FROM a.refund_amount, 'refund_amount', NULL),
        if(b.refund_ts IS DISTINCT FROM a.refund_ts, 'refund_ts', NULL),
        if(b.refund_reason IS DISTINCT FROM a.refund_reason, 'refund_reason', NULL),
        if(b.refund_ref IS DISTINCT FROM a.refund_ref, 'refund_ref', NULL),
        if(b.payment_ref IS DISTINCT FROM a.payment_ref, 'payment_ref', NULL),
        if(b.client_platform IS DISTINCT FROM a.client_platform, 'client_platform', NULL),
        if(b.client_browser IS DISTINCT FROM a.client_browser, 'client_browser', NULL)
    ), NULL) AS changed_columns,
    coalesce(a.subscription_id, b.subscription_id) AS subscription_id,
    (
        if(a.total_amt > 0 AND a.order_status IN ('Confirmed', 'Completed'), a.total_amt, 0)
        - if(b.total_amt > 0 AND b.order_status IN ('Confirmed', 'Completed'), b.total_amt, 0)
    )::DECIMAL(18, 2) AS cash_gap,
    (greatest(a.refund_amount, 0) - greatest(b.refund_amount, 0))::DECIMAL(18, 2) AS refund_gap
FROM billing_orders b
FULL JOIN order_changes_merge a USING (order_identifier)
WHERE changed_columns IS DISTINCT FROM ''
