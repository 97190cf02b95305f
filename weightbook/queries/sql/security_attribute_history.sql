WITH marked AS (
    SELECT *, ticker IS DISTINCT FROM lag(ticker) OVER days
        OR type IS DISTINCT FROM lag(type) OVER days AS is_new
    FROM ${daily_series}
    WHERE ticker IS NOT NULL AND type IS NOT NULL
    WINDOW days AS (PARTITION BY code ORDER BY reference_date)
), numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY code ORDER BY reference_date) AS version
    FROM marked
)
SELECT
    code, version, ticker, type, min(reference_date) AS valid_from,
    lead(min(reference_date)) OVER (PARTITION BY code ORDER BY version) AS valid_to,
    count(*) AS observations
FROM numbered
GROUP BY code, version, ticker, type
