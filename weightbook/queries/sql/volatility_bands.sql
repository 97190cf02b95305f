SELECT
    row_number() OVER (ORDER BY day, ticker, code, place) AS position,
    code, day AS reference_date, ticker, mean_part_7_days, std_part_7_days,
    mean_part_7_days + std_part_7_days AS upper,
    mean_part_7_days - std_part_7_days AS lower
FROM ${framed_series}
WHERE code IN (SELECT code FROM watchlist)
    AND day IS NOT NULL AND ticker IS NOT NULL AND std_part_7_days IS NOT NULL
