-- uses: clean_rows
SELECT
    trial_check,
    count(DISTINCT subscription_id) AS unique_subs,
    coalesce(sum(mrr_amount), 0)::DECIMAL(18, 2) AS mrr_amount_sum
FROM (SELECT unnest(['FREE', 'PAID', 'TRIAL']) AS trial_check)
LEFT JOIN (SELECT * FROM clean_rows WHERE curr_status = 'Active') USING (trial_check)
GROUP BY trial_check
