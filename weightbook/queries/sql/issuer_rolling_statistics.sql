WITH issuers AS (
    SELECT ticker, reference_date, count(*) AS code_count, round(sum(part), 6) AS part
    FROM ${daily_series}
    WHERE ticker IS NOT NULL
    GROUP BY ticker, reference_date
)
SELECT
    *,
    avg(part) OVER frame AS mean_part_7_days,
    quantile_disc(part, 0.5) OVER frame AS median_part_7_days,
    stddev_samp(part) OVER frame AS std_part_7_days,
    max(part) OVER frame AS max_part_7_days,
    min(part) OVER frame AS min_part_7_days
FROM issuers
WINDOW frame AS (PARTITION BY ticker ORDER BY reference_date ROWS 6 PRECEDING)
