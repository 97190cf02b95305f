WITH bodies AS (
    SELECT delivery_id, json_extract(if(json_valid(body), body, '{}'), '$.Records[*]') AS records
    FROM arrival_events
), records AS (
    SELECT delivery_id, generate_subscripts(records, 1) AS record_no, unnest(records) AS record
    FROM bodies
    UNION ALL
    SELECT delivery_id, 0, NULL FROM bodies WHERE len(records) = 0
)
SELECT
    delivery_id, record_no,
    record ->> 'eventName' AS event_name,
    try_cast(record ->> 'eventTime' AS TIMESTAMP) AS event_time,
    CASE WHEN NOT contains(regexp_replace(key, '%[0-9A-Fa-f]{2}', '', 'g'), '%')
        THEN try(url_decode(replace(key, '+', ' '))) END AS object_key,
    try_cast(record ->> '$.s3.object.size' AS BIGINT) AS size_bytes,
    record ->> '$.s3.object.eTag' AS etag
FROM (SELECT *, record ->> '$.s3.object.key' AS key FROM records)
