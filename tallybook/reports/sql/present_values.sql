-- The KPIs that have no period, as a row per metric.
-- uses: active_subscribers, open_trials, renewal_state
SELECT unnest(['active_now', 'active_at_month_start']) AS metric, unnest([active_now, active_at_month_start]) AS value
FROM active_subscribers
UNION ALL
SELECT 'open_trials', t.open_trials FROM open_trials t
UNION ALL
SELECT
    unnest(['active_at_start', 'churned', 'renewed', 'waiting']),
    unnest([active_at_start, churned, renewed, waiting])
FROM renewal_state
