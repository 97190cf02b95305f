WITH registered AS (SELECT * FROM raw_snapshots WHERE regexp_full_match(date, '[0-9-]+'))
SELECT * FROM (WITH raw_snapshots AS (SELECT * FROM registered) SELECT * FROM ${refine_snapshots})
