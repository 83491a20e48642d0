-- given: clean_rows = scoped_rows
-- uses: cash_and_mrr
SELECT period, cash AS gross_cash, mrr AS gross_mrr FROM cash_and_mrr
