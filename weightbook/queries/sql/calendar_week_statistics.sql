SELECT DISTINCT ON (cod, day)
    cod AS code, day AS reference_date, count(finite) OVER week AS n,
    avg(finite) OVER week AS mean_part,
    quantile_disc(finite, 0.5) OVER week AS median_part,
    stddev_samp(finite) OVER week AS std_part,
    max(finite) OVER week AS max_part,
    min(finite) OVER week AS min_part
FROM (SELECT *, CASE WHEN isfinite(weight) THEN weight END AS finite FROM ${parsed_rows})
WHERE cod IS NOT NULL AND day IS NOT NULL
WINDOW week AS (PARTITION BY cod ORDER BY day RANGE INTERVAL 6 DAY PRECEDING)
