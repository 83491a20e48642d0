-- Each user's newest dated phone.
SELECT user_id, contact_value AS contact_number, created_ts
FROM contacts
WHERE contact_type = 1 AND created_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY created_ts DESC, contact_value DESC) = 1
