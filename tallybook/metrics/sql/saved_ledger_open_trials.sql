-- uses: saved_running_trials
SELECT
    count(DISTINCT subscription_id) AS open_trials,
    coalesce(min(subscribed_date), DATE '2026-06-12') AS first_start,
    coalesce(max(subscribed_date), DATE '2026-06-17') AS last_start
FROM saved_running_trials
