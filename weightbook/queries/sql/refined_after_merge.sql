WITH merged AS ${merged_rows}
SELECT * FROM (WITH raw_snapshots AS (SELECT * FROM merged) SELECT * FROM ${refine_snapshots})
