-- The orders after the latest change of each.
SELECT * EXCLUDE (change_id, change_ts, change_type), change_id AS last_change_id
FROM (SELECT * FROM billing_orders UNION ALL BY NAME SELECT * FROM order_changes)
QUALIFY row_number() OVER (PARTITION BY order_identifier ORDER BY change_id DESC NULLS LAST) = 1
    AND change_type IS DISTINCT FROM 'delete'
