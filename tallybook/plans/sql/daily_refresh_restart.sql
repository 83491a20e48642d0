-- uses: headline_kpis, metrics_matrix, period_variance, monthly_trend, report_metadata
-- uses: plan_performance, plan_crosstab, retention_matrix, rate_components, active_by_plan
-- uses: open_trial_roster, paid_churn_roster, trial_churn_roster, raw_csv_export, active_snapshots
SELECT 'headline_kpis' AS output_name, count(*) AS row_count FROM headline_kpis
UNION ALL SELECT 'metrics_matrix', count(*) FROM metrics_matrix
UNION ALL SELECT 'period_variance', count(*) FROM period_variance
UNION ALL SELECT 'monthly_trend', count(*) FROM monthly_trend
UNION ALL SELECT 'report_metadata', count(*) FROM report_metadata
UNION ALL SELECT 'plan_performance', count(*) FROM plan_performance
UNION ALL SELECT 'plan_crosstab', count(*) FROM plan_crosstab
UNION ALL SELECT 'retention_matrix', count(*) FROM retention_matrix
UNION ALL SELECT 'rate_components', count(*) FROM rate_components
UNION ALL SELECT 'active_by_plan', count(*) FROM active_by_plan
UNION ALL SELECT 'open_trial_roster', count(*) FROM open_trial_roster
UNION ALL SELECT 'paid_churn_roster', count(*) FROM paid_churn_roster
UNION ALL SELECT 'trial_churn_roster', count(*) FROM trial_churn_roster
UNION ALL SELECT 'raw_csv_export', count(*) FROM raw_csv_export
UNION ALL SELECT 'active_snapshots', count(*) FROM active_snapshots
