-- uses: clean_rows, reporting_periods
SELECT period, dimension, dimension_value, count(DISTINCT subscription_id) AS unique_subs
FROM (
    SELECT 'subscription_type' AS dimension, subscription_type AS dimension_value, * FROM clean_rows
    UNION ALL
    SELECT 'platform', platform, * FROM clean_rows WHERE subscription_type = 'New Subscription'
    UNION ALL
    SELECT 'device_type', device_type, * FROM clean_rows WHERE subscription_type = 'New Subscription'
)
JOIN reporting_periods ON subscribed_date BETWEEN first_day AND last_day
GROUP BY ALL
