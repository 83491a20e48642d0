-- The same after the order changes.
-- given: billing_orders = order_changes_merge
-- uses: monthly_cash_and_refunds
SELECT * FROM monthly_cash_and_refunds
