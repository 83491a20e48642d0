-- uses: monthly_cash_and_refunds, restated_cash_and_refunds
SELECT
    month,
    coalesce(earlier.cash, 0)::DECIMAL(18, 2) AS cash_before,
    coalesce(later.cash, 0)::DECIMAL(18, 2) AS cash_after,
    coalesce(earlier.refunds, 0)::DECIMAL(18, 2) AS refunds_before,
    coalesce(later.refunds, 0)::DECIMAL(18, 2) AS refunds_after,
    ((cash_after - refunds_after) - (cash_before - refunds_before))::DECIMAL(18, 2) AS net_change
FROM monthly_cash_and_refunds earlier
FULL JOIN restated_cash_and_refunds later USING (month)
