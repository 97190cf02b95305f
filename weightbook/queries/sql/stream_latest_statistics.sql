SELECT
    cod AS code, day AS reference_date, asset AS ticker, weight AS part,
    count(*) OVER frame AS frame_rows,
    avg(weight) OVER frame AS mean_part_7_days,
    quantile_disc(weight, 0.5) OVER frame AS median_part_7_days,
    stddev_samp(weight) OVER frame AS std_part_7_days,
    max(weight) OVER frame AS max_part_7_days,
    min(weight) OVER frame AS min_part_7_days
FROM ${parsed_rows}
WHERE cod IS NOT NULL AND day IS NOT NULL
WINDOW frame AS (
    PARTITION BY cod ORDER BY day, weight NULLS FIRST, asset NULLS FIRST ROWS 6 PRECEDING
)
QUALIFY row_number() OVER frame = count(*) OVER (PARTITION BY cod)
