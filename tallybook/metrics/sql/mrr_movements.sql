-- uses: saved_mrr_by_month
WITH moves AS (
    SELECT
        month,
        amount AS closing,
        coalesce(lag(amount) OVER (PARTITION BY subscription_id ORDER BY month), 0) AS opening,
        CASE
            WHEN month = first_month THEN 'new'
            WHEN opening = closing THEN NULL
            WHEN opening = 0 THEN 'returned'
            WHEN closing = 0 THEN 'lost'
            ELSE if(closing > opening, 'upgraded', 'downgraded')
        END AS movement
    FROM saved_mrr_by_month
)
SELECT
    month,
    sum(opening)::DECIMAL(18, 2) AS opening_mrr,
    sum(if(movement = 'new', closing - opening, 0))::DECIMAL(18, 2) AS new_mrr,
    sum(if(movement = 'upgraded', closing - opening, 0))::DECIMAL(18, 2) AS upgraded_mrr,
    sum(if(movement = 'downgraded', closing - opening, 0))::DECIMAL(18, 2) AS downgraded_mrr,
    sum(if(movement = 'returned', closing - opening, 0))::DECIMAL(18, 2) AS returned_mrr,
    sum(if(movement = 'lost', closing - opening, 0))::DECIMAL(18, 2) AS lost_mrr,
    sum(closing)::DECIMAL(18, 2) AS closing_mrr,
    count(*) FILTER (movement = 'new') AS new_subs,
    count(*) FILTER (movement = 'upgraded') AS upgraded_subs,
    count(*) FILTER (movement = 'downgraded') AS downgraded_subs,
    count(*) FILTER (movement = 'returned') AS returned_subs,
    count(*) FILTER (movement = 'lost') AS lost_subs
FROM moves
GROUP BY month
