SELECT DISTINCT
    regexp_extract(object_key, 'date=([0-9-]+)/', 1) AS date,
    'date=' || date || '/' AS location
FROM raw_objects
WHERE date <> ''
