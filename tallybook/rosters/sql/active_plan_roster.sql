-- uses: clean_subscriptions
SELECT
    subscription_id,
    if(trial_start IS NOT NULL AND (first_paid_date < DATE '2026-06-01') IS NOT TRUE, 'Trials', plan_segment) AS bucket,
    user_id, plan_segment, paid_till, curr_status
FROM clean_subscriptions
WHERE start_date <= DATE '2026-05-31' AND access_end > DATE '2026-05-31'
