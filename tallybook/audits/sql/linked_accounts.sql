-- uses: clean_subscriptions
WITH RECURSIVE held AS (
    SELECT DISTINCT *
    FROM (
        SELECT user_id, 'phone' AS kind, replace(contact_value, ' ', '') AS value FROM contacts WHERE contact_type = 1
        UNION ALL
        SELECT user_id, 'gateway', replace(customer_ref, ' ', '') FROM payment_options
    )
    WHERE value <> '' AND user_id IN (SELECT user_id FROM user_accounts)
),
links AS (
    SELECT unnest([user_id, hub]) AS origin, unnest([hub, user_id]) AS target
    FROM (SELECT user_id, min(user_id) OVER (PARTITION BY kind, value) AS hub FROM held)
),
reached(user_id, source) AS (
    SELECT user_id, user_id FROM user_accounts
    UNION
    SELECT target, source FROM reached JOIN links ON origin = user_id WHERE source < target
)
SELECT
    user_id,
    group_id,
    count(*) OVER members AS group_size,
    sum(coalesce(trials, 0)) OVER members::BIGINT AS group_trials
FROM (SELECT user_id, min(source) AS group_id FROM reached GROUP BY user_id)
LEFT JOIN (SELECT user_id, count(trial_start) AS trials FROM clean_subscriptions GROUP BY user_id) USING (user_id)
WINDOW members AS (PARTITION BY group_id)
