SELECT * FROM ${refine_snapshots}
WHERE code IN (SELECT code FROM watchlist) AND code <> '' AND reference_date <> ''
