-- Distinct changes per UTC hour.
SELECT
    date_trunc('hour', change_ts) AS hour_start,
    count(*) AS changes,
    count(*) FILTER (change_type = 'insert') AS inserts,
    count(*) FILTER (change_type = 'delete') AS deletes,
    count(*) FILTER (change_type <> 'delete' AND order_status = 'Failed') AS failures,
    count(*) FILTER (change_type <> 'delete' AND order_status IN ('Cancelled', 'Refund')) AS cancellations
FROM (SELECT DISTINCT * FROM order_changes)
GROUP BY hour_start
