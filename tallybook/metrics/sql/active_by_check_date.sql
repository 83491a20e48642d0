-- uses: rows_of_all_products
WITH check_dates AS (
    SELECT strftime(month, '%b %Y') AS month_label, month::DATE - 1 AS check_date
    FROM generate_series(DATE '2025-10-01', DATE '2026-06-01', INTERVAL 1 MONTH) AS months(month)
    UNION ALL
    SELECT 'Jun 17 2026', DATE '2026-06-17'
),
known AS (
    SELECT
        subscription_id, subscription_name AS plan, duration, access_end,
        timezone('America/Los_Angeles', timezone('UTC', created_ts))::DATE AS created,
        min(subscribed_date) FILTER (order_status IN ('Confirmed', 'Completed') AND total_amt > 0) AS first_charge
    FROM rows_of_all_products
    JOIN subscriptions USING (subscription_id)
    GROUP BY ALL
)
SELECT
    month_label,
    check_date,
    count(*) FILTER (plan = 'Free') AS free_monthly,
    count(*) FILTER (has_paid AND plan = 'Lite' AND duration = 'Monthly') AS lite_monthly,
    count(*) FILTER (has_paid AND plan = 'Lite' AND duration = 'Yearly') AS lite_yearly,
    count(*) FILTER (has_paid AND plan = 'Unlimited' AND duration = 'Monthly') AS unlimited_monthly,
    count(*) FILTER (has_paid AND plan = 'Unlimited' AND duration = 'Yearly') AS unlimited_yearly,
    count(*) FILTER (NOT has_paid AND plan <> 'Free') AS trial,
    count(*) FILTER (plan NOT IN ('Free', 'Lite', 'Unlimited')) AS other,
    count(*) AS total_active
FROM (
    SELECT *, (first_charge <= check_date) IS TRUE AS has_paid
    FROM check_dates
    JOIN known ON created <= check_date AND access_end > check_date
)
GROUP BY ALL
