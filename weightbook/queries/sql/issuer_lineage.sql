WITH RECURSIVE names AS (
    SELECT DISTINCT cod AS code, nullif(asset, '') AS ticker
    FROM raw_snapshots
    WHERE cod IS NOT NULL
), reached AS (
    SELECT code, code AS relative FROM names
    UNION
    SELECT reached.code, partner.code
    FROM reached
    JOIN names AS own ON own.code = reached.relative
    JOIN names AS partner ON partner.ticker = own.ticker
), families AS (
    SELECT code, min(relative) AS family FROM reached GROUP BY code
)
SELECT DISTINCT
    code, family,
    count(DISTINCT code) OVER (PARTITION BY family) AS family_codes,
    count(DISTINCT ticker) OVER (PARTITION BY family) AS family_tickers
FROM families JOIN names USING (code)
