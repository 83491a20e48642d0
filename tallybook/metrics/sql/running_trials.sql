-- Trials that have begun, are unpaid, and have at most 31 days left.
-- uses: clean_subscriptions
SELECT *
FROM clean_subscriptions
WHERE trial_start <= DATE '2026-06-17'
    AND first_paid_date IS NULL
    AND (
        paid_till BETWEEN DATE '2026-06-18' AND DATE '2026-07-19'
        OR (paid_till IS NULL AND trial_start >= DATE '2026-06-12')
    )
