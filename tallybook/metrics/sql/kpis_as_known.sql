-- Each report date has two whole ledgers of its own: one of the tables at its cutoff, and one of today's.
-- uses: tracked_segments
WITH views AS (
    SELECT
        day::DATE AS report_date, basis, date_trunc('month', day)::DATE AS first_day, day::DATE - 1 AS last_day,
        if(basis = 'as_known', day + INTERVAL 11 HOUR, 'infinity'::TIMESTAMP) AS cutoff
    FROM generate_series(DATE '2025-07-18', DATE '2026-06-18', INTERVAL 1 MONTH) AS days(day),
        (VALUES ('as_known'), ('restated')) AS bases(basis)
),
last_changes AS (
    SELECT *
    FROM views
    JOIN subscription_changes ON basis = 'as_known' AND change_ts < cutoff
    QUALIFY row_number() OVER (PARTITION BY report_date, subscription_id ORDER BY change_ts DESC, change_id DESC) = 1
),
states AS (
    SELECT * REPLACE (coalesce((
        SELECT max(r.paid_till_ts)
        FROM subscription_renewals r
        WHERE r.subscription_id = c.subscription_id AND r.renewed_ts > c.change_ts AND r.renewed_ts < c.cutoff
    ), c.paid_till_ts) AS paid_till_ts)
    FROM last_changes c
    WHERE change_type <> 'delete'
    UNION ALL BY NAME
    SELECT * FROM views JOIN subscriptions ON basis = 'restated'
),
ledgers AS (
    SELECT
        *,
        if(subscription_name = 'Free', 'Free Monthly', subscription_name || ' ' || duration) AS plan_segment,
        timezone('America/Los_Angeles', timezone('UTC', order_ts))::DATE AS subscribed_date,
        timezone('America/Los_Angeles', timezone('UTC', refund_ts))::DATE AS refund_date,
        timezone('America/Los_Angeles', timezone('UTC', paid_till_ts))::DATE AS paid_till,
        timezone('America/Los_Angeles', timezone('UTC', end_ts))::DATE AS end_date,
        coalesce(refund_ts < cutoff, true) AS knows_refund,
        order_status IN ('Confirmed', 'Completed')
            OR (order_status IN ('Cancelled', 'Refund') AND NOT knows_refund) AS settled,
        settled AND total_amt > 0 AND subscription_name <> 'Free' AS paid
    FROM states
    JOIN plans USING (plan_id)
    JOIN billing_orders USING (subscription_id)
    WHERE product = 'core' AND order_ts < cutoff
),
facts AS (
    SELECT
        report_date, basis, subscription_id, paid_till, duration,
        if(paid_till <= end_date, end_date, paid_till) AS access_end,
        min(subscribed_date) FILTER (settled) AS start_date,
        min(subscribed_date) FILTER (paid) AS first_paid_date,
        min(order_ts) FILTER (settled)
            = min(order_ts) FILTER (settled AND price > 0 AND discount = price AND total_amt = 0) AS is_trial,
        sum(total_amt) FILTER (paid AND subscribed_date BETWEEN first_day AND last_day) AS paid_in,
        sum(total_amt) FILTER (paid AND date_diff('month', subscribed_date, first_day) BETWEEN 0 AND 11) AS accruing,
        sum(refund_amount)
            FILTER (knows_refund AND refund_amount > 0 AND refund_date BETWEEN first_day AND last_day) AS paid_out
    FROM ledgers
    WHERE plan_segment IN (SELECT plan_segment FROM tracked_segments)
    GROUP BY ALL
    HAVING count(*) FILTER (knows_refund AND refund_reason ILIKE '%test%') = 0
)
SELECT
    report_date,
    basis,
    count(*) FILTER (start_date < report_date AND access_end >= report_date) AS active,
    count(first_paid_date) FILTER (access_end BETWEEN first_day AND last_day) AS churn_events,
    count(first_paid_date) FILTER (start_date < first_day AND access_end >= first_day) AS churn_base,
    coalesce(round_even(churn_events * 10000 / nullif(churn_base, 0), 0), 0) / 10000 AS churn_rate,
    count(*) FILTER (
        is_trial AND coalesce(first_paid_date, paid_till, start_date + 7) BETWEEN first_day AND last_day
    ) AS trials_ended,
    count(*) FILTER (is_trial AND first_paid_date BETWEEN first_day AND last_day) AS trials_converted,
    coalesce(sum(paid_in), 0)::DECIMAL(18, 2) AS cash,
    coalesce(
        (sum(if(duration ILIKE '%year%', accruing * 100, paid_in * 1200))::BIGINT + 6) // 12 * 0.01, 0
    )::DECIMAL(18, 2) AS mrr,
    coalesce(sum(paid_out), 0)::DECIMAL(18, 2) AS refunds
FROM views
LEFT JOIN facts USING (report_date, basis)
GROUP BY report_date, basis
