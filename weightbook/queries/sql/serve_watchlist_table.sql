SELECT served.*, earlier.code IS NULL AS added
FROM ${refined_after_merge} served
LEFT JOIN (SELECT DISTINCT cod AS code, date FROM raw_snapshots) earlier
    ON served.code = earlier.code AND reference_date = date
WHERE served.code IN (SELECT code FROM watchlist) AND served.code <> '' AND reference_date <> ''
