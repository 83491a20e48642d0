-- Who was active at each month start. A trial that is unpaid then is judged on its Trial rows alone.
-- uses: saved_clean_rows, saved_histories, months_of_year
SELECT
    month_start,
    if(had_trial AND (first_paid < month_start) IS NOT TRUE, 'Trials', latest_segment) AS bucket,
    subscription_id,
    latest_segment,
    if(max(paid_till) <= max(end_date), max(end_date), max(paid_till)) AS access_end
FROM months_of_year
JOIN saved_clean_rows ON subscribed_date < month_start
JOIN saved_histories USING (subscription_id)
WHERE bucket <> 'Trials' OR subscription_type = 'Trial'
GROUP BY month_start, subscription_id, bucket, latest_segment
HAVING access_end >= month_start
