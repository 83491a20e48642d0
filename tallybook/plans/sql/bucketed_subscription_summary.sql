-- The layout of the store changes no value.
-- uses: subscription_summary
SELECT * FROM subscription_summary
