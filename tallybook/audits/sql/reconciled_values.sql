-- This month's value of each reconciled metric.
-- uses: period_values, present_values
SELECT metric, value::DECIMAL(18, 2) AS value
FROM (SELECT metric, mtd AS value FROM period_values UNION ALL SELECT * FROM present_values)
WHERE metric IN (
    'active_now', 'churn_events', 'churn_base', 'active_at_start', 'churned', 'renewed', 'open_trials',
    'trials_ended', 'trials_converted', 'free_base', 'free_converted', 'cash', 'mrr', 'refunds'
)
