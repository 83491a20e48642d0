-- uses: saved_clean_rows
SELECT
    from_segment,
    to_segment,
    count(*) AS moves,
    count(DISTINCT subscription_id) AS unique_subs,
    from_segment = 'Free Monthly'
        OR (from_segment = 'Lite Monthly' AND to_segment <> 'Free Monthly')
        OR (from_segment = 'Lite Yearly' AND to_segment = 'Unlimited Yearly')
        OR (from_segment = 'Unlimited Monthly' AND to_segment LIKE '% Yearly') AS allowed
FROM (
    SELECT
        subscription_id,
        lag(plan_segment) OVER (
            PARTITION BY subscription_id ORDER BY subscribed_date, order_identifier NULLS FIRST, plan_segment
        ) AS from_segment,
        plan_segment AS to_segment
    FROM saved_clean_rows
    WHERE subscribed_date IS NOT NULL
)
WHERE from_segment <> to_segment
GROUP BY from_segment, to_segment
