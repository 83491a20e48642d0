-- uses: cash_of_every_status, net_revenue, scoped_rows, reporting_periods
WITH by_status AS (
    SELECT
        period,
        sum(if(order_status IN ('Cancelled', 'Refund'), total_amt, 0))::DECIMAL(18, 2) AS reversed_cash,
        sum(if(order_status NOT IN ('Cancelled', 'Refund'), total_amt, 0))::DECIMAL(18, 2) AS other_cash
    FROM reporting_periods
    LEFT JOIN scoped_rows
        ON scope = 'unsettled' AND trial_check = 'PAID' AND subscribed_date BETWEEN first_day AND last_day
    GROUP BY period
)
SELECT
    period, gross_cash, gross_mrr, cash AS settled_cash, reversed_cash, other_cash, refunds,
    (gross_cash - refunds)::DECIMAL(18, 2) AS net_cash
FROM cash_of_every_status
JOIN net_revenue USING (period)
JOIN by_status USING (period)
