-- The Trial rows, up to yesterday, of the saved ledger's open trials.
-- uses: saved_clean_rows
SELECT *
FROM saved_clean_rows
WHERE subscription_type = 'Trial'
    AND subscribed_date <= DATE '2026-06-17'
    AND subscription_id NOT IN (SELECT subscription_id FROM saved_clean_rows WHERE trial_check = 'PAID')
WINDOW own AS (PARTITION BY subscription_id)
QUALIFY bool_or(paid_till > DATE '2026-06-17' OR (paid_till IS NULL AND subscribed_date > DATE '2026-06-11')) OVER own
    AND (max(paid_till) OVER own > DATE '2026-07-19') IS NOT TRUE
