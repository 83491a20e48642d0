-- uses: clean_rows, reporting_periods
SELECT
    period,
    count(DISTINCT subscription_id) FILTER (subscription_type = 'Renewal' AND trial_check = 'PAID') AS paid_renewals
FROM reporting_periods
LEFT JOIN clean_rows ON subscribed_date BETWEEN first_day AND last_day
GROUP BY period
