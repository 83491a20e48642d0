-- The ledger's orders with their type and scope.
-- uses: ledger_rows
SELECT order_identifier, subscription_id, subscription_type, scope FROM ledger_rows WHERE order_identifier IS NOT NULL
