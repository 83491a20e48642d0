-- The tracked plan segments in display order.
SELECT *
FROM (VALUES
    ('Free Monthly', 1), ('Lite Monthly', 2), ('Lite Yearly', 3), ('Unlimited Monthly', 4), ('Unlimited Yearly', 5)
) AS segments(plan_segment, segment_order)
