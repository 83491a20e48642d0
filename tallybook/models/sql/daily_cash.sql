-- The cash that came in on each day, against which a forecast is judged.
-- uses: clean_rows
SELECT subscribed_date AS day, sum(total_amt) AS cash FROM clean_rows WHERE trial_check = 'PAID' GROUP BY ALL
