-- uses: clean_subscriptions
SELECT
    subscription_id,
    user_id,
    start_date,
    trial_start IS NOT NULL AND count(trial_start) OVER earlier > 0 AS repeat_trial,
    (access_end > start_date AND max(access_end) OVER earlier > start_date) IS TRUE AS overlaps_earlier
FROM clean_subscriptions
WINDOW earlier AS (
    PARTITION BY user_id ORDER BY start_date, subscription_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY repeat_trial OR overlaps_earlier
