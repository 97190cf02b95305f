-- The days with a usable row, each with the one before it.
SELECT reference_date, lag(reference_date) OVER (ORDER BY reference_date) AS previous_date
FROM (SELECT DISTINCT reference_date FROM ${daily_series})
