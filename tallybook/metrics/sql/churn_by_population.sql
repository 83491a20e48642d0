-- Churn of all payers and of each segment's.
-- uses: average_active_base, reporting_periods
SELECT
    population,
    period,
    count(*) FILTER (access_end BETWEEN first_day AND last_day) AS churn_events,
    coalesce(average_base, count(*) FILTER (start_date <= first_day - 1 AND access_end > first_day - 1)) AS churn_base,
    coalesce(round_even(churn_events * 10000 / nullif(churn_base, 0), 0), 0) / 10000 AS churn_rate,
    round(1 - churn_rate, 4) AS retention_rate
FROM (
    SELECT *, unnest((SELECT list(plan_segment) || ['paid'] FROM tracked_segments)) AS population FROM reporting_periods
)
LEFT JOIN average_active_base USING (population, period)
LEFT JOIN paying_populations USING (population)
GROUP BY population, period, average_base
