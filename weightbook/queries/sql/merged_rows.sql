-- The raw rows once the last upload of each incoming file has replaced the file with its key.
SELECT * FROM raw_snapshots WHERE object_key NOT IN (SELECT object_key FROM incoming_snapshots)
UNION ALL BY NAME
SELECT * FROM incoming_snapshots QUALIFY landed_at = max(landed_at) OVER (PARTITION BY object_key)
