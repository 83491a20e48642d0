-- uses: active_as_of, tracked_segments
WITH RECURSIVE timeline AS (
    SELECT subscription_id, check_date, coalesce(plan_segment, 'Inactive') AS state
    FROM (
        SELECT subscription_id, month::DATE - 1 AS check_date
        FROM (SELECT subscription_id, min(check_date) AS first_seen FROM active_as_of GROUP BY subscription_id)
        JOIN generate_series(DATE '2025-06-01', DATE '2026-06-01', INTERVAL 1 MONTH) AS months(month)
            ON first_seen < month
    )
    LEFT JOIN active_as_of USING (subscription_id, check_date)
),
shares AS (
    SELECT state, target, count(*) / sum(count(*)) OVER (PARTITION BY state) AS share
    FROM (SELECT state, lead(state) OVER (PARTITION BY subscription_id ORDER BY check_date) AS target FROM timeline)
    WHERE target IS NOT NULL
    GROUP BY state, target
),
projected(months_ahead, state, members) AS (
    SELECT 0, state, count(*)::DOUBLE FROM timeline WHERE check_date = DATE '2026-05-31' GROUP BY state
    UNION ALL
    SELECT months_ahead + 1, coalesce(target, state), sum(members * coalesce(share, 1))
    FROM projected
    LEFT JOIN shares USING (state)
    WHERE months_ahead < 12
    GROUP BY 1, 2
)
SELECT months_ahead, state, coalesce(members, 0) AS expected_subs
FROM (
    SELECT unnest(range(13))::INTEGER AS months_ahead, state
    FROM (SELECT plan_segment AS state FROM tracked_segments UNION ALL SELECT 'Inactive')
)
LEFT JOIN projected USING (months_ahead, state)
