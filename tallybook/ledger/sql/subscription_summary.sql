-- uses: saved_clean_rows
SELECT
    subscription_id,
    count(*) AS order_rows,
    count(*) FILTER (trial_check = 'PAID') > 0 AS ever_paid,
    min(subscribed_date) AS first_order_date,
    max(subscribed_date) AS last_order_date,
    max(r.paid_till) AS paid_till,
    max(r.end_date) AS end_date,
    if(max(r.paid_till) <= max(r.end_date), max(r.end_date), max(r.paid_till)) AS access_end,
    first(curr_status ORDER BY r.paid_till DESC NULLS FIRST, curr_status DESC)
        FILTER (curr_status IS NOT NULL) AS curr_status
FROM saved_clean_rows r
GROUP BY subscription_id
