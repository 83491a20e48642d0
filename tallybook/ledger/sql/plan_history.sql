WITH states AS (
    SELECT subscription_id, change_ts, if(change_type = 'delete', NULL, plan_id) AS held
    FROM subscription_changes
    QUALIFY row_number() OVER (PARTITION BY subscription_id, change_ts ORDER BY change_id DESC) = 1
),
switches AS (
    SELECT * FROM states QUALIFY held IS DISTINCT FROM lag(held) OVER (PARTITION BY subscription_id ORDER BY change_ts)
),
spells AS (
    SELECT
        subscription_id,
        change_ts AS valid_from,
        lead(change_ts) OVER (PARTITION BY subscription_id ORDER BY change_ts) AS valid_to,
        held AS plan_id
    FROM switches
)
SELECT
    s.*,
    if(subscription_name = 'Free', 'Free Monthly', subscription_name || ' ' || duration) AS plan_segment,
    count(order_identifier) AS settled_orders,
    coalesce(sum(total_amt) FILTER (total_amt > 0), 0)::DECIMAL(18, 2) AS cash
FROM spells s
LEFT JOIN plans p ON p.plan_id = s.plan_id
LEFT JOIN billing_orders o ON o.subscription_id = s.subscription_id
    AND order_status IN ('Confirmed', 'Completed')
    AND order_ts >= valid_from
    AND order_ts < coalesce(valid_to, 'infinity')
WHERE s.plan_id IS NOT NULL
GROUP BY ALL
