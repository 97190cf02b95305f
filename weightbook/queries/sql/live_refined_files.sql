-- The visible, non-empty files that lie directly in a code and day folder.
SELECT
    substr(split_part(object_key, '/', 1), length('code=') + 1) AS code,
    substr(split_part(object_key, '/', 2), length('reference_date=') + 1) AS reference_date,
    size_bytes
FROM refined_objects
WHERE size_bytes > 0
    AND regexp_full_match(object_key, 'code=[^/]+/reference_date=[^/]+/[^/_.][^/]*')
