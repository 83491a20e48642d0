-- Each subscription of the saved ledger with its latest segment, first payment and trial.
-- uses: saved_clean_rows
SELECT
    subscription_id,
    last(plan_segment ORDER BY subscribed_date NULLS FIRST, order_identifier NULLS FIRST, plan_segment)
        AS latest_segment,
    min(subscribed_date) FILTER (trial_check = 'PAID') AS first_paid,
    bool_or(is_trial) AS had_trial,
    coalesce(first_paid, max(paid_till) FILTER (is_trial), min(subscribed_date) FILTER (is_trial) + 7) AS trial_end
FROM (SELECT *, subscription_type = 'Trial' AS is_trial FROM saved_clean_rows)
GROUP BY subscription_id
