-- Both sides of each control of a sound daily run.
-- uses: headline_kpis, rate_components, active_by_plan, metrics_matrix, plan_performance, order_ledger
-- uses: open_trial_roster, paid_churn_roster, trial_churn_roster, active_snapshots, raw_csv_export
SELECT control, coalesce(expected, 0)::DECIMAL(18, 2) AS expected, coalesce(actual, 0)::DECIMAL(18, 2) AS actual
FROM (
    SELECT 'open_trials', (SELECT value FROM headline_kpis WHERE metric = 'open_trials'), count(*)
    FROM open_trial_roster
    UNION ALL
    SELECT 'paid_churn', (SELECT churn_events FROM rate_components WHERE segment = 'Overall'), count(*)
    FROM paid_churn_roster
    UNION ALL
    SELECT 'trial_churn', (SELECT trials_ended - trials_converted FROM rate_components WHERE segment = 'Overall'),
        count(*)
    FROM trial_churn_roster
    UNION ALL
    SELECT 'snapshots', (SELECT sum(total_active)::BIGINT FROM active_by_plan), count(*)
    FROM active_snapshots
    UNION ALL
    SELECT 'order_types', (SELECT lifetime FROM metrics_matrix WHERE metric = 'total_transactions'), sum(lifetime)
    FROM metrics_matrix WHERE metric IN ('trials', 'new_subs', 'renewals')
    UNION ALL
    SELECT 'segment_cash', (SELECT lifetime FROM metrics_matrix WHERE metric = 'cash'), sum(cash)
    FROM plan_performance WHERE period = 'lifetime'
    UNION ALL
    SELECT 'raw_rows', (SELECT count(*) FROM order_ledger WHERE subscribed_date <= DATE '2026-06-17'), count(*)
    FROM raw_csv_export
) AS controls(control, expected, actual)
