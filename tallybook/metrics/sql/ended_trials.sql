-- Each trial under the periods in which it ended, and whether it has a payment in that same period.
-- uses: trial_lifecycle, reporting_periods
SELECT
    period,
    plan_segment,
    EXISTS (
        SELECT 1
        FROM clean_rows r
        WHERE r.subscription_id = t.subscription_id
            AND trial_check = 'PAID'
            AND subscribed_date BETWEEN first_day AND last_day
    ) AS paid
FROM trial_lifecycle t
JOIN reporting_periods ON trial_end BETWEEN first_day AND last_day
