-- Each account with its smallest name, gateway account and address.
SELECT u.*, a.city, a.state, a.zip_code
FROM (
    SELECT
        user_id,
        email_id,
        (SELECT min(full_name) FROM user_credentials c WHERE c.user_id = u.user_id) AS full_name,
        (SELECT min(customer_ref) FROM payment_options p WHERE p.user_id = u.user_id) AS customer_ref,
        (SELECT min(address_id) FROM address_links WHERE entity_type = 3 AND entity_id = u.user_id) AS address_id
    FROM user_accounts u
) u
LEFT JOIN addresses a ON a.address_id = u.address_id
