-- From the saved ledger: who was active on each month end and on the day before yesterday.
-- uses: saved_clean_rows
WITH check_dates AS (
    SELECT unnest(generate_series(first_month, DATE '2026-06-01', INTERVAL 1 MONTH))::DATE - 1 AS check_date
    FROM (SELECT date_trunc('month', min(subscribed_date)) AS first_month FROM saved_clean_rows)
    UNION ALL
    SELECT DATE '2026-06-16'
)
SELECT
    check_date,
    subscription_id,
    if(max(paid_till) <= max(end_date), max(end_date), max(paid_till)) AS access_end,
    first(plan_segment ORDER BY subscribed_date DESC, order_identifier DESC NULLS LAST, plan_segment DESC)
        AS plan_segment
FROM check_dates
JOIN saved_clean_rows ON subscribed_date <= check_date
GROUP BY check_date, subscription_id
HAVING access_end > check_date
