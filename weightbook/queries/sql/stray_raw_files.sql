WITH objects AS (
    SELECT *, string_split(object_key, '/')[-1] AS name, split_part(object_key, '/', 1)[6:] AS date
    FROM raw_objects
    WHERE NOT ends_with(object_key, '/')
)
SELECT object_key, size_bytes, CASE
    WHEN NOT regexp_matches(object_key, 'date=[0-9-]+/') THEN 'no_partition'
    WHEN NOT regexp_full_match(object_key, 'date=[0-9-]+/[^/]+') THEN 'wrong_place'
    WHEN NOT regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR date < '0001'
        OR try_cast(date AS DATE) IS NULL THEN 'bad_date'
    WHEN name[1] IN ('_', '.') THEN 'hidden'
    WHEN size_bytes <= 0 THEN 'empty'
    WHEN NOT ends_with(name, '.parquet') THEN 'other_format'
END AS reason
FROM objects
WHERE reason IS NOT NULL
