-- given: billing_orders = order_changes_merge, subscriptions = subscriptions_after_changes
-- uses: clean_subscriptions, periods_at_feed_end
WITH payers AS (
    SELECT * FROM clean_subscriptions WHERE first_paid_date IS NOT NULL
),
base_days AS (
    SELECT period, first_day - 1 AS check_date FROM periods_at_feed_end WHERE period NOT IN ('ytd', 'lifetime')
    UNION ALL
    SELECT period, unnest(generate_series(first_month, DATE '2026-07-01', INTERVAL 1 MONTH))::DATE - 1
    FROM (
        SELECT 'ytd' AS period, DATE '2026-01-01' AS first_month
        UNION ALL
        SELECT 'lifetime', date_trunc('month', min(start_date)) FROM payers
    )
),
bases AS (
    SELECT period, round_even(count(subscription_id) / count(DISTINCT check_date), 0)::BIGINT AS base
    FROM base_days
    LEFT JOIN payers ON start_date <= check_date AND check_date < access_end
    GROUP BY period
),
lost AS (
    SELECT period, count(subscription_id) AS churn_events
    FROM periods_at_feed_end
    LEFT JOIN payers ON access_end BETWEEN first_day AND last_day
    GROUP BY period
)
SELECT
    period,
    churn_events,
    coalesce(base, 0) AS churn_base,
    coalesce(round_even(churn_events * 10000 / nullif(base, 0), 0), 0) / 10000 AS churn_rate,
    (SELECT count(*) FROM clean_subscriptions WHERE access_end > DATE '2026-07-08') AS active_now,
    (SELECT count(*) FROM clean_subscriptions WHERE start_date <= DATE '2026-06-30' AND access_end > DATE '2026-06-30')
        AS active_at_month_start
FROM lost
LEFT JOIN bases USING (period)
