-- Counts and revenue of the saved ledger, by the same rules as for the source tables.
-- given: clean_rows = saved_clean_rows
-- uses: subscription_counts, cash_and_mrr
SELECT period, total_transactions, unique_users, cash, mrr FROM subscription_counts JOIN cash_and_mrr USING (period)
