-- uses: active_roster
SELECT * EXCLUDE (roster)
FROM (SELECT unnest(['YEARLY', '2026-07', 'monthly2026-06-2', '777', '%']) AS term, * FROM active_roster)
WHERE roster = 'active_now'
    AND contains(lower(concat(subscription_id, user_id, plan_segment, paid_till, curr_status)), lower(term))
