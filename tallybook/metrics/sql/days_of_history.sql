-- Every day from the start of history to the day before the report.
SELECT unnest(generate_series(DATE '2023-01-01', DATE '2026-06-17', INTERVAL 1 DAY))::DATE AS day
