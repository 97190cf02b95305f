WITH present AS (
    SELECT DISTINCT cod AS code, day, dense_rank() OVER (ORDER BY day) AS day_no
    FROM ${parsed_rows}
    WHERE cod IS NOT NULL AND day IS NOT NULL
), runs AS (
    SELECT *, day_no - row_number() OVER (PARTITION BY code ORDER BY day) AS run FROM present
)
SELECT
    code, min(day) AS first_date, max(day) AS last_date, count(*) AS trading_days,
    min(day_no) - lag(max(day_no)) OVER (PARTITION BY code ORDER BY run) - 1 AS gap_before,
    max(day) = (SELECT max(day) FROM present) AS is_current
FROM runs
GROUP BY code, run
