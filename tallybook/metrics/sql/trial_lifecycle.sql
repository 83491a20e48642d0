-- uses: clean_subscriptions
SELECT
    subscription_id, plan_segment, trial_start, first_paid_date,
    coalesce(first_paid_date, paid_till, trial_start + 7) AS trial_end
FROM clean_subscriptions
WHERE trial_start IS NOT NULL
