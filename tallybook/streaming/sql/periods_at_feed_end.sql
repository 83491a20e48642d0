-- The six periods of the report for 2026-07-09.
SELECT *
FROM (VALUES
    ('yesterday', DATE '2026-07-08', DATE '2026-07-08'),
    ('mtd', DATE '2026-07-01', DATE '2026-07-08'),
    ('prev_full', DATE '2026-06-01', DATE '2026-06-30'),
    ('prev_same', DATE '2026-06-01', DATE '2026-06-08'),
    ('ytd', DATE '2026-01-01', DATE '2026-07-08'),
    ('lifetime', DATE '0001-01-01', DATE '2026-07-08')
) AS periods(period, first_day, last_day)
