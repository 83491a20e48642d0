-- uses: trial_lifecycle
SELECT subscription_id, trial_start, first_paid_date, (first_paid_date - trial_start)::INTEGER AS trial_days
FROM trial_lifecycle
WHERE first_paid_date IS NOT NULL
