-- given: billing_orders = order_changes_merge, reporting_periods = periods_at_feed_end
-- uses: type_counts, net_revenue, cancellations
SELECT period, trials, new_subs, renewals, cash, mrr, refunds, net_cash, cancelled_orders
FROM type_counts
JOIN net_revenue USING (period)
JOIN cancellations USING (period)
