-- The saved ledger's settled rows of tracked segments.
-- uses: saved_ledger_load, tracked_segments
SELECT *
FROM saved_ledger_load
WHERE order_status IN ('Confirmed', 'Completed') AND plan_segment IN (SELECT plan_segment FROM tracked_segments)
