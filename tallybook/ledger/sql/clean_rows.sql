-- The settled scoped rows.
-- uses: ledger_rows
SELECT * FROM ledger_rows WHERE scope = 'clean'
