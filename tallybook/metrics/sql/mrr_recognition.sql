-- Shares are in twelfths of a cent, which is exact.
-- uses: clean_rows
WITH shares AS (
    SELECT
        plan_segment,
        subscription_id,
        (date_trunc('month', subscribed_date) + to_months(later))::DATE AS month,
        if(later = 0, total_amt, 0) AS received,
        (total_amt * if(duration = 'Yearly', 100, 1200))::BIGINT AS twelfths
    FROM (SELECT *, unnest(range(if(duration = 'Yearly', 12, 1)))::INTEGER AS later FROM clean_rows)
    WHERE trial_check = 'PAID' AND subscribed_date <= DATE '2026-06-17'
)
SELECT
    plan_segment,
    month,
    sum(received)::DECIMAL(18, 2) AS cash,
    ((sum(twelfths)::BIGINT + 6) // 12 * 0.01)::DECIMAL(18, 2) AS recognized,
    ((sum(sum(received * 1200 - twelfths)) OVER so_far::BIGINT + 6) // 12 * 0.01)::DECIMAL(18, 2) AS deferred,
    count(DISTINCT subscription_id) AS paying_subs
FROM shares
GROUP BY plan_segment, month
WINDOW so_far AS (PARTITION BY plan_segment ORDER BY month)
