-- uses: saved_buckets
SELECT bucket, subscription_id, latest_segment AS plan_segment, access_end
FROM saved_buckets
WHERE month_start = DATE '2026-06-01'
