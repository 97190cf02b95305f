SELECT object_key, cod, asset, part, date, concat_ws(
    ',',
    CASE WHEN regexp_full_match(coalesce(cod, ''), ' *') THEN 'no_code' END,
    CASE WHEN regexp_full_match(coalesce(asset, ''), ' *') THEN 'no_ticker' END,
    CASE WHEN date IS NULL THEN 'no_date' WHEN day IS NULL THEN 'bad_date' END,
    CASE
        WHEN part IS NULL THEN 'no_part'
        WHEN weight IS NULL OR NOT isfinite(weight) THEN 'bad_part'
        WHEN weight NOT BETWEEN 0 AND 100 THEN 'part_out_of_range'
    END
) AS reasons
FROM ${parsed_rows}
WHERE reasons <> ''
