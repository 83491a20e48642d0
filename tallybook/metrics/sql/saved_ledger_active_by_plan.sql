-- uses: saved_buckets, months_of_year
SELECT
    month_start,
    count(*) FILTER (bucket = 'Free Monthly') AS free_monthly,
    count(*) FILTER (bucket = 'Trials') AS trials,
    count(*) FILTER (bucket = 'Lite Monthly') AS lite_monthly,
    count(*) FILTER (bucket = 'Lite Yearly') AS lite_yearly,
    count(*) FILTER (bucket = 'Unlimited Monthly') AS unlimited_monthly,
    count(*) FILTER (bucket = 'Unlimited Yearly') AS unlimited_yearly,
    count(bucket) AS total_active
FROM months_of_year
LEFT JOIN saved_buckets USING (month_start)
GROUP BY month_start
