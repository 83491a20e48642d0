-- uses: saved_access_by_day
SELECT * FROM saved_access_by_day WHERE check_date BETWEEN DATE '2023-01-31' AND DATE '2026-05-31'
