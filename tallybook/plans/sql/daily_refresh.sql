-- uses: active_subscribers, type_counts, cash_and_mrr, paid_churn, raw_csv_export, active_snapshots
-- uses: open_trial_roster, paid_churn_roster, trial_churn_roster
SELECT
    count(*) AS ledger_rows,
    count(DISTINCT user_id) AS ledger_users,
    count(DISTINCT subscription_id) FILTER (scope = 'qa') AS qa_subscriptions,
    count(*) FILTER (scope = 'untracked') AS untracked_rows,
    count(*) FILTER (scope IN ('clean', 'unsettled')) AS scoped_rows,
    (SELECT active_now FROM active_subscribers) AS active_now,
    (SELECT new_subs FROM type_counts WHERE period = 'mtd') AS mtd_new_subs,
    (SELECT cash FROM cash_and_mrr WHERE period = 'mtd') AS mtd_cash,
    (SELECT churn_rate FROM paid_churn WHERE period = 'mtd') AS mtd_churn_rate,
    (SELECT count(*) FROM open_trial_roster) AS open_trials,
    (SELECT count(*) FROM paid_churn_roster) AS paid_churned,
    (SELECT count(*) FROM trial_churn_roster) AS trial_churned,
    (SELECT count(*) FROM raw_csv_export) AS raw_rows,
    (SELECT count(*) FROM active_snapshots) AS snapshot_rows
FROM ledger_rows
