-- Every dated row of a security with its place in the series and its seven-row statistics.
SELECT
    cod AS code, date AS reference_date, asset AS ticker, type, weight AS part, theoricalQty,
    (SELECT min(date) FROM raw_snapshots) AS initial_date,
    avg(weight) OVER frame AS mean_part_7_days,
    quantile_disc(weight, 0.5) OVER frame AS median_part_7_days,
    stddev_samp(weight) OVER frame AS std_part_7_days,
    max(weight) OVER frame AS max_part_7_days,
    min(weight) OVER frame AS min_part_7_days,
    row_number() OVER frame AS place,
    day
FROM ${parsed_rows}
WHERE cod IS NOT NULL
WINDOW frame AS (
    PARTITION BY cod
    ORDER BY date NULLS FIRST, weight NULLS FIRST, asset NULLS FIRST, type NULLS FIRST,
        theoricalQty NULLS FIRST
    ROWS 6 PRECEDING
)
QUALIFY date IS NOT NULL
