SELECT mean_part_7_days, std_part_7_days, ticker
FROM ${framed_series}
WHERE reference_date = '2024-01-30' AND ticker IS NOT NULL AND std_part_7_days IS NOT NULL
