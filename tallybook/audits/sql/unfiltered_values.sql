-- The reconciled metrics over those rows.
-- given: ledger_rows = unfiltered_rows
-- uses: reconciled_values
SELECT * FROM reconciled_values
