-- This month's paying subscriptions, and whether each churned or renewed.
-- uses: clean_subscriptions
SELECT
    subscription_id,
    access_end <= DATE '2026-06-17' AS has_churned,
    subscription_id IN (
        SELECT subscription_id
        FROM clean_rows
        WHERE trial_check = 'PAID'
            AND subscription_type = 'Renewal'
            AND subscribed_date BETWEEN DATE '2026-06-01' AND DATE '2026-06-17'
    ) AS has_renewed
FROM clean_subscriptions
WHERE first_paid_date IS NOT NULL AND access_end > DATE '2026-05-31'
