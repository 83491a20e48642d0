-- The sorted lifetime cash of each segment's paying users, whose percentiles are estimated.
-- uses: clean_rows
SELECT segment, list(cash ORDER BY cash) AS sorted_cash
FROM (
    SELECT segment, user_id, sum(total_amt) AS cash
    FROM (SELECT unnest(['Overall', plan_segment]) AS segment, * FROM clean_rows)
    WHERE trial_check = 'PAID' AND subscribed_date <= DATE '2026-06-17'
    GROUP BY ALL
)
GROUP BY segment
