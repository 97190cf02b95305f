WITH landed AS (SELECT * FROM raw_snapshots WHERE landed_at < TIMESTAMP '2023-12-01')
SELECT * FROM (WITH raw_snapshots AS (SELECT * FROM landed) SELECT * FROM ${refine_snapshots})
