-- uses: period_contributions
SELECT
    period,
    coalesce(sum(cash_in), 0)::DECIMAL(18, 2) AS cash,
    coalesce((sum(twelfths)::BIGINT + 6) // 12 * 0.01, 0)::DECIMAL(18, 2) AS mrr
FROM reporting_periods
LEFT JOIN period_contributions USING (period)
GROUP BY period
