-- uses: saved_running_trials, saved_histories, subscription_summary, saved_ledger_plan_roster
SELECT 'open_trials' AS roster, subscription_id, plan_segment, paid_till AS ends_on
FROM saved_running_trials
QUALIFY row_number() OVER (
    PARTITION BY subscription_id
    ORDER BY subscribed_date DESC, order_identifier DESC NULLS LAST, plan_segment DESC, paid_till DESC NULLS LAST
) = 1
UNION ALL
SELECT 'paid_churn', subscription_id, latest_segment, access_end
FROM subscription_summary
JOIN saved_histories USING (subscription_id)
WHERE ever_paid AND curr_status = 'In-Active' AND access_end BETWEEN DATE '2026-06-01' AND DATE '2026-06-17'
UNION ALL
SELECT 'trial_churn', subscription_id, latest_segment, trial_end
FROM saved_histories
WHERE had_trial AND first_paid IS NULL AND trial_end BETWEEN DATE '2026-06-01' AND DATE '2026-06-17'
UNION ALL
SELECT * FROM saved_ledger_plan_roster
