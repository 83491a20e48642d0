-- uses: reconciled_values, unfiltered_values
SELECT metric, kpi.value AS kpi_value, raw.value AS source_value, (raw.value - kpi.value)::DECIMAL(18, 2) AS gap
FROM reconciled_values kpi
JOIN unfiltered_values raw USING (metric)
