WITH placed AS (
    SELECT
        cod AS code,
        row_number() OVER (PARTITION BY cod ORDER BY date NULLS FIRST, weight NULLS FIRST) AS place,
        date AS reference_date, weight AS part
    FROM ${parsed_rows}
    WHERE cod IS NOT NULL
)
SELECT
    *,
    avg(part) OVER month AS mean_21,
    quantile_disc(part, 0.5) OVER month AS median_21,
    stddev_samp(part) OVER month AS std_21,
    max(part) OVER month AS max_21,
    min(part) OVER month AS min_21,
    avg(part) OVER quarter AS mean_63,
    quantile_disc(part, 0.5) OVER quarter AS median_63,
    stddev_samp(part) OVER quarter AS std_63,
    max(part) OVER quarter AS max_63,
    min(part) OVER quarter AS min_63
FROM placed
WINDOW
    month AS (PARTITION BY code ORDER BY place ROWS 20 PRECEDING),
    quarter AS (PARTITION BY code ORDER BY place ROWS 62 PRECEDING)
QUALIFY reference_date IS NOT NULL
