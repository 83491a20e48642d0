-- This month's values of each subscription that the product, QA or segment filter leaves out.
-- given: ledger_rows = unfiltered_rows
-- uses: clean_subscriptions, renewal_pool, running_trials, trial_lifecycle, period_contributions, scoped_rows
-- uses: tracked_segments
WITH reasons AS (
    SELECT DISTINCT
        subscription_id,
        CASE
            WHEN product != 'core' THEN 'other_product'
            WHEN subscription_id IN (SELECT subscription_id FROM billing_orders WHERE refund_reason ILIKE '%test%')
                THEN 'qa'
            WHEN plan_segment NOT IN (SELECT plan_segment FROM tracked_segments) THEN 'untracked'
        END AS reason
    FROM scoped_rows
),
payers AS (SELECT * FROM clean_subscriptions WHERE first_paid_date IS NOT NULL),
ended AS (SELECT * FROM trial_lifecycle WHERE trial_end BETWEEN DATE '2026-06-01' AND DATE '2026-06-17'),
own_values(metric, subscription_id, gap) AS (
    SELECT 'active_now', subscription_id, 1 FROM clean_subscriptions WHERE access_end > DATE '2026-06-17'
    UNION ALL
    SELECT 'churn_events', subscription_id, 1
    FROM payers WHERE access_end BETWEEN DATE '2026-06-01' AND DATE '2026-06-17'
    UNION ALL
    SELECT 'churn_base', subscription_id, 1
    FROM payers WHERE start_date <= DATE '2026-05-31' AND access_end > DATE '2026-05-31'
    UNION ALL SELECT 'active_at_start', subscription_id, 1 FROM renewal_pool
    UNION ALL SELECT 'churned', subscription_id, 1 FROM renewal_pool WHERE has_churned
    UNION ALL SELECT 'renewed', subscription_id, 1 FROM renewal_pool WHERE has_renewed
    UNION ALL SELECT 'open_trials', subscription_id, 1 FROM running_trials
    UNION ALL SELECT 'trials_ended', subscription_id, 1 FROM ended
    UNION ALL SELECT 'trials_converted', subscription_id, 1 FROM ended WHERE first_paid_date IS NOT NULL
    UNION ALL SELECT 'cash', subscription_id, sum(cash_in) FROM period_contributions WHERE period = 'mtd' GROUP BY ALL
    UNION ALL
    SELECT 'mrr', subscription_id, (sum(twelfths)::BIGINT + 6) // 12 * 0.01
    FROM period_contributions WHERE period = 'mtd' GROUP BY ALL
    UNION ALL
    SELECT 'refunds', subscription_id, sum(refund_amount)
    FROM scoped_rows
    WHERE refund_amount > 0 AND refund_date BETWEEN DATE '2026-06-01' AND DATE '2026-06-17'
    GROUP BY ALL
)
SELECT metric, subscription_id, reason, gap::DECIMAL(18, 2) AS gap
FROM own_values
JOIN reasons USING (subscription_id)
WHERE reason IS NOT NULL AND gap != 0
