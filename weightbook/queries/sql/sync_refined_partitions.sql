WITH folders AS (
    SELECT
        code, reference_date, count(*) AS files,
        'code=' || code || '/reference_date=' || reference_date || '/' AS path
    FROM ${live_refined_files}
    GROUP BY code, reference_date
)
SELECT
    code, reference_date,
    CASE WHEN code <> '__HIVE_DEFAULT_PARTITION__' THEN array_to_string(list_transform(
        regexp_extract_all(code, '(?s)%[0-9A-Fa-f]{2}|.'),
        lambda piece: if(length(piece) = 3, chr(('0x' || piece[2:])::INTEGER), piece)
    ), '') END AS symbol,
    CASE
        WHEN files IS NULL THEN 'drop'
        WHEN entries.location IS NULL THEN 'add'
        WHEN entries.location <> path THEN 'relocate'
        ELSE 'keep'
    END AS action,
    path AS location,
    coalesce(files, 0) AS file_count
FROM folders FULL JOIN refined_partitions AS entries USING (code, reference_date)
