-- The subscriptions after the latest change of each since the extract.
SELECT * EXCLUDE (change_id, change_ts, change_type, delivery_no)
FROM (
    SELECT * FROM subscriptions
    UNION ALL BY NAME
    SELECT * FROM subscription_changes WHERE change_ts >= TIMESTAMP '2026-06-18 19:00:00'
)
QUALIFY row_number() OVER (PARTITION BY subscription_id ORDER BY change_ts DESC NULLS LAST, change_id DESC) = 1
    AND change_type IS DISTINCT FROM 'delete'
