-- Every overall KPI as a row per metric, with a column per period.
-- uses: subscription_counts, type_counts, net_revenue, cancellations, paid_churn, trial_conversion
-- uses: free_conversion
WITH figures AS (
    SELECT *, churn_base - churn_events AS retained
    FROM subscription_counts
    JOIN type_counts USING (period)
    JOIN net_revenue USING (period)
    JOIN cancellations USING (period)
    JOIN paid_churn USING (period)
    JOIN trial_conversion USING (period)
    JOIN free_conversion USING (period)
),
cells AS (
    FROM (SELECT period, COLUMNS(* EXCLUDE (period))::DECIMAL(18, 4) FROM figures)
    UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (period))))
)
FROM cells
PIVOT (max(value) FOR period IN ('yesterday', 'mtd', 'prev_full', 'prev_same', 'ytd', 'lifetime') GROUP BY metric)
