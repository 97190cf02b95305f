SELECT
    'participation_history' AS dataset,
    count(*) AS row_count,
    count(DISTINCT ticker) AS ticker_count
FROM ${participation_history}
UNION ALL
SELECT 'volatility_bands', count(*), count(DISTINCT ticker) FROM ${volatility_bands}
UNION ALL
SELECT 'band_outline', count(*), count(DISTINCT ticker) FROM ${band_outline}
UNION ALL
SELECT 'previous_day_distribution', count(*), count(DISTINCT ticker)
FROM ${previous_day_distribution}
UNION ALL
SELECT 'box_statistics', count(*), count(DISTINCT ticker) FROM ${box_statistics}
UNION ALL
SELECT 'mean_vs_volatility', count(*), count(DISTINCT ticker) FROM ${mean_vs_volatility}
