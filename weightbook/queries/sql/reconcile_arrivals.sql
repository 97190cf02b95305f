WITH announced AS (
    SELECT object_key, count(*) AS records, count(DISTINCT etag) AS tag_count, list(etag) AS tags
    FROM ${stream_run_requests}
    WHERE object_key IS NOT NULL
    GROUP BY object_key
)
SELECT
    object_key, coalesce(records, 0) AS notifications, coalesce(tag_count, 0) AS versions,
    CASE
        WHEN records IS NULL THEN 'unannounced'
        WHEN etag IS NULL THEN 'vanished'
        WHEN list_contains(tags, etag) THEN 'ok'
        ELSE 'unconfirmed'
    END AS status
FROM announced FULL JOIN raw_objects USING (object_key)
