-- Ledger rows with no product, QA or segment filter.
-- uses: rows_of_all_products
SELECT *, if(order_status IN ('Confirmed', 'Completed'), 'clean', 'unsettled') AS scope FROM rows_of_all_products
