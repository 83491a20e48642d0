-- Local access dates and status of every subscription.
SELECT
    subscription_id,
    timezone('America/Los_Angeles', timezone('UTC', paid_till_ts))::DATE AS paid_till,
    timezone('America/Los_Angeles', timezone('UTC', end_ts))::DATE AS end_date,
    CASE WHEN paid_till <= end_date THEN end_date ELSE paid_till END AS access_end,
    CASE WHEN access_end > DATE '2026-06-17' THEN 'Active' ELSE 'In-Active' END AS curr_status
FROM subscriptions
