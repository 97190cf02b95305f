SELECT DISTINCT
    regexp_extract(object_key, 'code=([^/]+)/reference_date=([^/]+)/', 1) AS code,
    regexp_extract(object_key, 'code=([^/]+)/reference_date=([^/]+)/', 2) AS reference_date,
    'code=' || code || '/reference_date=' || reference_date || '/' AS location
FROM refined_objects
WHERE code <> ''
