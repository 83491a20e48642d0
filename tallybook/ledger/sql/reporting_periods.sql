-- The six periods of the report for 2026-06-18.
SELECT *
FROM (VALUES
    ('yesterday', DATE '2026-06-17', DATE '2026-06-17'),
    ('mtd', DATE '2026-06-01', DATE '2026-06-17'),
    ('prev_full', DATE '2026-05-01', DATE '2026-05-31'),
    ('prev_same', DATE '2026-05-01', DATE '2026-05-17'),
    ('ytd', DATE '2026-01-01', DATE '2026-06-17'),
    ('lifetime', DATE '0001-01-01', DATE '2026-06-17')
) AS periods(period, first_day, last_day)
