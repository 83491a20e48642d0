-- uses: clean_subscriptions
WITH reports AS (
    SELECT day::DATE AS report_date, date_trunc('month', day)::DATE AS month, (month - INTERVAL 1 MONTH)::DATE AS before
    FROM generate_series(DATE '2026-01-01', DATE '2026-06-18', INTERVAL 1 DAY) AS days(day)
),
spans AS (
    SELECT report_date, 'mtd' AS period, month AS first_day, report_date - 1 AS last_day FROM reports
    UNION ALL
    SELECT report_date, 'prev_same', before, before + day(report_date - 1)::INTEGER - 1 FROM reports
),
ordered AS (
    SELECT
        report_date,
        period,
        count(user_id) AS total_transactions,
        count(DISTINCT user_id) AS unique_users,
        sum(if(trial_check = 'PAID', total_amt, 0))::DECIMAL(18, 2) AS cash
    FROM spans
    LEFT JOIN clean_rows ON subscribed_date BETWEEN first_day AND last_day
    GROUP BY report_date, period
),
lost AS (
    SELECT
        report_date,
        period,
        count(first_paid_date) FILTER (access_end <= last_day) AS churn_events,
        count(first_paid_date) FILTER (start_date < first_day) AS churn_base,
        coalesce(round_even(churn_events * 10000 / nullif(churn_base, 0), 0), 0) / 10000 AS churn_rate
    FROM spans
    LEFT JOIN clean_subscriptions ON access_end >= first_day
    GROUP BY report_date, period
)
SELECT * FROM ordered JOIN lost USING (report_date, period)
