-- uses: period_contributions
WITH totals AS (
    SELECT
        platform_label,
        period,
        count(*) FILTER (dated_in) AS total_transactions,
        sum(cash_in)::DECIMAL(18, 2) AS cash,
        ((sum(twelfths)::BIGINT + 6) // 12 * 0.01)::DECIMAL(18, 2) AS mrr
    FROM period_contributions
    GROUP BY ALL
),
ranks AS (
    SELECT
        platform_label,
        row_number() OVER (
            ORDER BY
                total_transactions DESC,
                list_position(['iOS App', 'Android App', 'Web', 'Mobile Browser'], platform_label)
        )::INTEGER AS platform_rank
    FROM totals
    WHERE period = 'mtd'
)
SELECT platform_label, period, platform_rank, total_transactions, cash, mrr
FROM totals
JOIN ranks USING (platform_label)
