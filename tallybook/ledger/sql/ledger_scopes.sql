-- uses: ledger_rows
SELECT subscription_id, order_identifier, scope FROM ledger_rows
