SELECT
    cod AS code, asset AS ticker, count(*) AS row_count,
    count(*) OVER (PARTITION BY cod) AS tickers_of_code,
    count(*) OVER (PARTITION BY asset) AS codes_of_ticker
FROM raw_snapshots
WHERE cod IS NOT NULL AND asset IS NOT NULL
GROUP BY cod, asset
QUALIFY tickers_of_code > 1 OR codes_of_ticker > 1
