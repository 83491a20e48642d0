-- uses: clean_rows
SELECT cohort, order_identifier, subscription_id, user_id, subscribed_date
FROM (
    SELECT 'ever_paid' AS cohort, * FROM clean_rows
    WHERE subscription_id IN (SELECT subscription_id FROM clean_rows WHERE trial_check = 'PAID')
    UNION ALL
    SELECT 'trial_paid', * FROM clean_rows
    WHERE trial_check = 'PAID'
        AND subscription_id IN (SELECT subscription_id FROM clean_rows WHERE subscription_type = 'Trial')
    UNION ALL
    SELECT 'free_user_paid', * FROM clean_rows
    WHERE trial_check = 'PAID' AND user_id IN (SELECT user_id FROM clean_rows WHERE trial_check = 'FREE')
)
