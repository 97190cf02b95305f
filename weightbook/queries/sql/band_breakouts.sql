SELECT
    code, day AS reference_date, ticker, part, mean_part_7_days, std_part_7_days,
    if(part > mean_part_7_days, 'above', 'below') AS side,
    (part - mean_part_7_days) / std_part_7_days AS z_score
FROM ${framed_series}
WHERE day IS NOT NULL AND isfinite(part) AND isfinite(std_part_7_days) AND std_part_7_days > 0
    AND abs(part - mean_part_7_days) > std_part_7_days + 1e-9
