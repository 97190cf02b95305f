WITH registered AS (SELECT * FROM raw_snapshots WHERE regexp_full_match(date, '[0-9-]+')),
refined AS (WITH raw_snapshots AS (SELECT * FROM registered) SELECT * FROM ${framed_series}),
charts(chart, over_time, rolling) AS (
    VALUES ('participation_history', true, false), ('volatility_bands', true, true),
        ('previous_day_distribution', false, false), ('mean_vs_volatility', false, true)
)
SELECT
    chart,
    if(over_time, rank() OVER (PARTITION BY chart ORDER BY day, ticker), NULL) AS position,
    code, day AS reference_date, ticker,
    if(rolling, NULL, part) AS part,
    if(rolling, mean_part_7_days, NULL) AS mean_part_7_days,
    if(rolling, std_part_7_days, NULL) AS std_part_7_days,
    if(rolling AND over_time, mean_part_7_days + std_part_7_days, NULL) AS upper,
    if(rolling AND over_time, mean_part_7_days - std_part_7_days, NULL) AS lower
FROM refined, charts
WHERE day IS NOT NULL AND ticker IS NOT NULL AND if(rolling, std_part_7_days, part) IS NOT NULL
    AND if(over_time, code IN (SELECT code FROM watchlist), day = DATE '2024-01-30')
