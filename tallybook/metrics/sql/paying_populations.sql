-- Ever-paid subscriptions, once as population 'paid' and once under their segment.
-- uses: clean_subscriptions
SELECT unnest(['paid', plan_segment]) AS population, * FROM clean_subscriptions WHERE first_paid_date IS NOT NULL
