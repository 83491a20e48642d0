-- uses: running_trials
SELECT
    count(*) AS open_trials,
    coalesce(min(trial_start), DATE '2026-06-12') AS first_start,
    coalesce(max(trial_start), DATE '2026-06-17') AS last_start
FROM running_trials
