-- uses: clean_subscriptions
SELECT
    subscription_id, paid_till, end_date, access_end, if(paid_till <= end_date, 'end_date', 'paid_till') AS governed_by
FROM clean_subscriptions
WHERE access_end > DATE '2026-06-17'
