-- uses: clean_rows, reporting_periods
SELECT period, order_identifier, subscribed_date
FROM clean_rows
JOIN reporting_periods ON subscribed_date BETWEEN first_day AND last_day
