-- uses: active_snapshots
SELECT *
FROM active_snapshots
JOIN (
    VALUES (DATE '2026-05-01', DATE '2026-05-02'), (DATE '2026-06-01', DATE '2026-06-18')
) AS runs(snapshot_date, captured_on) USING (snapshot_date)
