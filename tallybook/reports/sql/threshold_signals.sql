-- uses: paid_churn, trial_conversion, free_conversion
WITH levels AS (
    SELECT name, coalesce(last(try_cast(threshold_value AS DOUBLE) ORDER BY row_no), standard) AS level
    FROM (VALUES
        ('churn_rate_warn', 0.05), ('churn_rate_bad', 0.08),
        ('trial_conv_warn', 0.30), ('trial_conv_bad', 0.20),
        ('free_conv_warn', 0.10)
    ) AS standards(name, standard)
    LEFT JOIN thresholds
        ON trim(threshold_key, ' ') = name AND regexp_full_match(threshold_value, ' *[+-]?(\d+\.?\d*|\.\d+) *')
    GROUP BY name, standard
),
rates AS (
    SELECT period, 'churn_rate' AS metric, 'churn_rate' AS prefix, churn_rate AS rate FROM paid_churn
    UNION ALL
    SELECT period, 'trial_rate', 'trial_conv', trial_rate FROM trial_conversion
    UNION ALL
    SELECT period, 'free_rate', 'free_conv', free_rate FROM free_conversion
)
SELECT
    period, metric, rate, warn.level AS warn_level, bad.level AS bad_level,
    CASE
        WHEN rate IS NULL THEN 'INFO'
        WHEN if(metric = 'churn_rate', rate >= bad_level, rate < bad_level) THEN 'BAD'
        WHEN if(metric = 'churn_rate', rate >= warn_level, rate < warn_level) THEN 'WARN'
        ELSE 'GOOD'
    END AS signal
FROM rates
JOIN levels warn ON warn.name = prefix || '_warn'
LEFT JOIN levels bad ON bad.name = prefix || '_bad'
