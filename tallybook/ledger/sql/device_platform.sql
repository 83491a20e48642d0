-- Device and channel of every order.
SELECT
    order_identifier,
    CASE
        WHEN client_browser = 'App' AND (is_iphone OR is_ipad) THEN 'IOS'
        WHEN client_browser = 'App' AND is_android THEN 'ANDROID'
        WHEN client_browser <> 'App' AND (is_android OR is_ipad) THEN 'Android_BROWSER_MOBILE'
        WHEN client_browser <> 'App' AND is_iphone THEN 'IOS_BROWSER_MOBILE'
        ELSE 'BROWSER_DESKTOP'
    END AS device_type,
    CASE
        WHEN device_type IN ('IOS', 'ANDROID') THEN 'Mobile App'
        WHEN device_type = 'BROWSER_DESKTOP' THEN 'Web'
        ELSE 'Mobile Browser'
    END AS platform,
    CASE device_type WHEN 'IOS' THEN 'iOS App' WHEN 'ANDROID' THEN 'Android App' ELSE platform END AS platform_label
FROM (
    SELECT
        *,
        client_platform IN ('iPhone', 'iPhone App') AS is_iphone,
        client_platform IN ('Android', 'Android App') AS is_android,
        contains(client_platform, 'iPad') AS is_ipad
    FROM billing_orders
)
