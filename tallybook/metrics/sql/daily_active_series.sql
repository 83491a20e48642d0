-- uses: clean_subscriptions, days_of_history
SELECT
    day,
    g.plan_segment,
    count(*) FILTER (day < access_end) AS active,
    count(*) FILTER (day = start_date) AS started,
    count(*) FILTER (day = access_end) AS ended
FROM (SELECT day, unnest((SELECT list(plan_segment) FROM tracked_segments)) AS plan_segment FROM days_of_history) g
LEFT JOIN (SELECT * FROM clean_subscriptions WHERE start_date < access_end) s
    ON s.plan_segment = g.plan_segment AND day BETWEEN start_date AND access_end
GROUP BY ALL
