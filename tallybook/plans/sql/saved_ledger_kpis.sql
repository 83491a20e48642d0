-- uses: saved_ledger_flows, subscription_summary, saved_access_by_day, reporting_periods
WITH payers AS (
    SELECT * FROM subscription_summary WHERE ever_paid
),
base_days AS (
    SELECT period, first_day - 1 AS check_date FROM reporting_periods WHERE period NOT IN ('ytd', 'lifetime')
    UNION ALL
    SELECT period, unnest(generate_series(first_month, DATE '2026-06-01', INTERVAL 1 MONTH))::DATE - 1
    FROM (
        SELECT 'ytd' AS period, DATE '2026-01-01' AS first_month
        UNION ALL
        SELECT 'lifetime', date_trunc('month', min(first_order_date)) FROM payers
    )
),
bases AS (
    SELECT period, round_even(count(subscription_id) / count(DISTINCT check_date), 0)::BIGINT AS base
    FROM base_days
    LEFT JOIN (SELECT * FROM saved_access_by_day SEMI JOIN payers USING (subscription_id)) USING (check_date)
    GROUP BY period
),
lost AS (
    SELECT period, count(*) FILTER (curr_status = 'In-Active') AS churn_events
    FROM reporting_periods
    LEFT JOIN payers ON access_end BETWEEN first_day AND last_day
    GROUP BY period
),
trials AS (
    SELECT
        min(subscribed_date) FILTER (trial_check = 'PAID') AS first_paid,
        coalesce(first_paid, max(paid_till) FILTER (is_trial), min(subscribed_date) FILTER (is_trial) + 7) AS trial_end
    FROM (SELECT *, subscription_type = 'Trial' AS is_trial FROM saved_clean_rows)
    GROUP BY subscription_id
    HAVING bool_or(is_trial)
),
ended AS (
    SELECT period, count(trial_end) AS trials_ended, count(first_paid) AS trials_converted
    FROM reporting_periods
    LEFT JOIN trials ON trial_end BETWEEN first_day AND last_day
    GROUP BY period
)
SELECT
    saved_ledger_flows.*,
    churn_events,
    coalesce(base, 0) AS churn_base,
    coalesce(round_even(churn_events * 10000 / nullif(base, 0), 0), 0) / 10000 AS churn_rate,
    trials_ended,
    trials_converted
FROM saved_ledger_flows
JOIN lost USING (period)
JOIN ended USING (period)
LEFT JOIN bases USING (period)
