-- Every tracked segment with every period longer than a day.
-- uses: tracked_segments, reporting_periods
SELECT unnest((SELECT list(plan_segment) FROM tracked_segments)) AS plan_segment, *
FROM reporting_periods
WHERE period <> 'yesterday'
