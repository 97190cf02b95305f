SELECT object_key, landed_at, min(date) AS date, count(*) AS row_count
FROM raw_snapshots
GROUP BY object_key, landed_at
