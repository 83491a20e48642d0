-- The saved ledger with its text cells typed.
WITH days AS (
    SELECT
        cell,
        CASE
            WHEN regexp_full_match(trim(cell, ' '), '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?|\d\d/\d\d/\d{4}')
                THEN try_strptime(trim(cell, ' '), ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%m/%d/%Y'])::DATE
        END AS day
    FROM (SELECT DISTINCT unnest([subscribed_date, paid_till, end_date]) AS cell FROM saved_ledger)
),
amounts AS (
    SELECT cell, try_cast(trim(cell, ' ') AS DECIMAL(18, 2)) AS amount
    FROM (SELECT DISTINCT unnest([subscription_amt, discount, total_amt]) AS cell FROM saved_ledger)
    WHERE regexp_full_match(trim(cell, ' '), '[+-]?(\d+\.?\d*|\.\d+)')
)
SELECT
    order_identifier, order_status, user_id, subscription_name, duration,
    CASE
        WHEN trim(subscription_name, ' ') = 'Free' THEN 'Free Monthly'
        ELSE trim(subscription_name, ' ') || ' ' || trim(duration, ' ')
    END AS plan_segment,
    coalesce(listed.amount, 0) AS subscription_amt,
    coalesce(waived.amount, 0) AS discount,
    coalesce(charged.amount, 0) AS total_amt,
    CASE
        WHEN charged.amount > 0 AND duration ILIKE '%year%' THEN ((charged.amount * 100)::BIGINT + 6) // 12 * 0.01
        WHEN charged.amount > 0 THEN charged.amount
        ELSE 0
    END::DECIMAL(18, 2) AS mrr_amount,
    trial_check, placed.day AS subscribed_date, paid.day AS paid_till, ended.day AS end_date,
    plan_status AS curr_status, subscription_id, subscription_type,
    NULL::VARCHAR AS device_type, NULL::VARCHAR AS platform
FROM saved_ledger s
LEFT JOIN amounts listed ON listed.cell = s.subscription_amt
LEFT JOIN amounts waived ON waived.cell = s.discount
LEFT JOIN amounts charged ON charged.cell = s.total_amt
LEFT JOIN days placed ON placed.cell = s.subscribed_date
LEFT JOIN days paid ON paid.cell = s.paid_till
LEFT JOIN days ended ON ended.cell = s.end_date
