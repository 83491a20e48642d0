-- The saved ledger without repeated rows.
SELECT DISTINCT * FROM saved_ledger
