WITH closing AS (
    SELECT * FROM ${framed_series}
    WHERE day IS NOT NULL
    QUALIFY place = max(place) OVER (PARTITION BY code, day)
)
SELECT
    day AS reference_date,
    row_number() OVER (PARTITION BY day ORDER BY round(std_part_7_days, 6) DESC, code) AS position,
    code, ticker, mean_part_7_days, std_part_7_days
FROM closing
WHERE std_part_7_days IS NOT NULL AND min_part_7_days >= 0 AND max_part_7_days <= 100
QUALIFY position <= 10
