-- Rows of the source tables that break each rule.
WITH settled AS (
    SELECT * FROM billing_orders WHERE order_status IN ('Confirmed', 'Completed')
),
tied AS (
    SELECT order_identifier
    FROM settled
    QUALIFY order_ts = min(order_ts) OVER (PARTITION BY subscription_id)
        AND count(*) OVER (PARTITION BY subscription_id, order_ts) > 1
),
subscription_rules AS (
    SELECT
        count(*) AS checked,
        count(*) FILTER (plan_id NOT IN (SELECT plan_id FROM plans)) AS unknown_plan,
        count(*) FILTER (subscription_id NOT IN (SELECT subscription_id FROM billing_orders)) AS no_orders,
        count(*) FILTER (paid_till_ts IS NULL AND subscription_id IN (SELECT subscription_id FROM settled))
            AS no_paid_till
    FROM subscriptions
),
order_rules AS (
    SELECT
        count(*) AS checked,
        count(*) FILTER (subscription_id NOT IN (SELECT subscription_id FROM subscriptions)) AS unknown_subscription,
        count(*) FILTER (order_status NOT IN ('Confirmed', 'Completed', 'Cancelled', 'Refund')) AS other_status,
        count(*) FILTER (total_amt <> price - discount) AS total_mismatch,
        count(*) FILTER (refund_amount > 0 AND refund_ts IS NULL) AS undated_refund,
        count(*) FILTER (refund_amount > 0 AND order_status NOT IN ('Cancelled', 'Refund')) AS refund_on_live_order,
        (SELECT count(*) FROM tied) AS tied_first_order
    FROM billing_orders
)
SELECT rule, violations, checked
FROM (FROM subscription_rules UNION ALL BY NAME FROM order_rules)
UNPIVOT (violations FOR rule IN (COLUMNS(* EXCLUDE (checked))))
