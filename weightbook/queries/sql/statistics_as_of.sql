SELECT
    code, day AS reference_date, DATE '2024-01-29' - day AS age_days, ticker, part,
    mean_part_7_days, median_part_7_days, std_part_7_days, max_part_7_days, min_part_7_days
FROM ${framed_series}
WHERE day < DATE '2024-01-29'
QUALIFY place = max(place) OVER (PARTITION BY code)
