-- uses: saved_clean_rows, reporting_periods
WITH payers AS (
    SELECT
        plan_segment,
        subscription_id,
        min(subscribed_date) AS first_order,
        if(max(paid_till) <= max(end_date), max(end_date), max(paid_till)) AS access_end,
        first(curr_status ORDER BY paid_till DESC NULLS FIRST, curr_status DESC)
            FILTER (curr_status IS NOT NULL) AS status
    FROM saved_clean_rows
    GROUP BY plan_segment, subscription_id
    HAVING bool_or(trial_check = 'PAID')
),
cells AS (
    SELECT
        plan_segment,
        period,
        count(*) FILTER (status = 'In-Active' AND access_end BETWEEN first_day AND last_day) AS churn_events,
        CASE period
            WHEN 'ytd' THEN generate_series(first_day, last_day, INTERVAL 1 MONTH)
            WHEN 'lifetime' THEN generate_series(date_trunc('month', min(first_order)), last_day, INTERVAL 1 MONTH)
            ELSE [first_day]
        END AS base_days
    FROM (SELECT *, unnest((SELECT list(plan_segment) FROM tracked_segments)) AS plan_segment FROM reporting_periods)
    LEFT JOIN payers USING (plan_segment)
    GROUP BY plan_segment, period, first_day, last_day
),
active AS (
    SELECT plan_segment, period, subscription_id
    FROM (SELECT plan_segment, period, unnest(base_days) AS day FROM cells)
    JOIN payers USING (plan_segment)
    JOIN saved_clean_rows USING (plan_segment, subscription_id)
    WHERE subscribed_date < day
    GROUP BY plan_segment, period, day, subscription_id
    HAVING if(max(paid_till) <= max(end_date), max(end_date), max(paid_till)) >= day
)
SELECT
    plan_segment,
    period,
    churn_events,
    coalesce(round_even(count(subscription_id) / nullif(len(base_days), 0), 0), 0)::BIGINT AS churn_base,
    coalesce(round_even(churn_events * 10000 / nullif(churn_base, 0), 0), 0) / 10000 AS churn_rate,
    round(1 - churn_rate, 4) AS retention_rate
FROM cells
LEFT JOIN active USING (plan_segment, period)
GROUP BY plan_segment, period, churn_events, base_days
