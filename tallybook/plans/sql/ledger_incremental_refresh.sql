-- uses: order_labels, changed_order_labels
SELECT
    order_identifier,
    coalesce(later.subscription_id, earlier.subscription_id) AS subscription_id,
    CASE WHEN earlier.scope IS NULL THEN 'added' WHEN later.scope IS NULL THEN 'removed' ELSE 'restated' END AS change,
    earlier.subscription_type AS old_type,
    later.subscription_type AS new_type,
    earlier.scope AS old_scope,
    later.scope AS new_scope
FROM order_labels earlier
FULL JOIN changed_order_labels later USING (order_identifier)
WHERE old_type IS DISTINCT FROM new_type OR old_scope IS DISTINCT FROM new_scope
