-- What each clean row adds to each period. Recurring revenue is in twelfths of a cent, which is exact.
-- uses: clean_rows, reporting_periods
SELECT
    p.period,
    r.* EXCLUDE (p),
    subscribed_date BETWEEN p.first_day AND p.last_day AS dated_in,
    if(trial_check = 'PAID' AND dated_in, total_amt, 0) AS cash_in,
    CASE
        WHEN NOT coalesce(duration ILIKE '%year%', false) THEN cash_in * 1200
        WHEN trial_check = 'PAID'
            AND date_diff('month', subscribed_date, p.first_day) <= 11
            AND date_diff('month', subscribed_date, p.last_day) >= 0 THEN total_amt * 100
        ELSE 0
    END::BIGINT AS twelfths
FROM (SELECT *, unnest((SELECT list(p) FROM reporting_periods p)) AS p FROM clean_rows) r
