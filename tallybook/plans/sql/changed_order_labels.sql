-- The same, rebuilt in full after the order changes.
-- given: billing_orders = order_changes_merge
-- uses: order_labels
SELECT * FROM order_labels
