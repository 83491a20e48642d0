-- uses: clean_rows
SELECT
    kind, subscription_id, order_identifier, user_id, subscribed_date, subscribed_time,
    plan_segment, subscription_type, platform, device_type
FROM (
    SELECT 'any' AS kind, * FROM clean_rows
    UNION ALL
    SELECT 'trial', * FROM clean_rows WHERE subscription_type = 'Trial'
)
QUALIFY row_number() OVER (
    PARTITION BY kind, subscription_id ORDER BY subscribed_date DESC, subscribed_time DESC, order_identifier DESC
) = 1
