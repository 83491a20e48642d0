-- uses: saved_clean_rows, reporting_periods
WITH free_rows AS (
    SELECT * FROM saved_clean_rows WHERE trial_check = 'FREE'
),
periods AS (
    SELECT
        *,
        period IN ('ytd', 'lifetime') AS averaged,
        if(period = 'lifetime', (SELECT date_trunc('month', min(subscribed_date)) FROM free_rows), first_day) AS since
    FROM reporting_periods
),
free_users AS (
    SELECT period, day, count(DISTINCT user_id) AS users
    FROM (SELECT *, unnest(generate_series(since, if(averaged, last_day, since), INTERVAL 1 MONTH)) AS day FROM periods)
    LEFT JOIN free_rows ON subscribed_date <= day AND paid_till > day
    GROUP BY period, day
),
converts AS (
    SELECT period, count(DISTINCT user_id) AS converted
    FROM periods
    JOIN free_rows f ON averaged OR (f.subscribed_date <= first_day AND f.paid_till > first_day)
    JOIN saved_clean_rows p USING (user_id)
    WHERE p.trial_check = 'PAID' AND p.subscribed_date BETWEEN first_day AND last_day
    GROUP BY period
)
SELECT
    period,
    coalesce(round_even(avg(users), 0), 0)::BIGINT AS free_base,
    if(free_base = 0, 0, coalesce(converted, 0)) AS free_converted,
    round_even(free_converted * 10000 / nullif(free_base, 0), 0) / 10000 AS free_rate
FROM periods
LEFT JOIN free_users USING (period)
LEFT JOIN converts USING (period)
GROUP BY period, converted
