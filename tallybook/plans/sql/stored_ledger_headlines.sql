-- A stored ledger loses nothing that the headline values need.
-- uses: headline_kpis
SELECT * FROM headline_kpis
