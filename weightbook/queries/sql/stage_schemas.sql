WITH declared AS (
    SELECT position AS slot, column_name, if(essential, 'string', 'int') AS data_type, kept
    FROM ${column_null_profile}
), pruned AS (
    SELECT * EXCLUDE (kept) FROM declared WHERE kept
), renamed AS (
    SELECT
        slot,
        CASE column_name
            WHEN 'cod' THEN 'code' WHEN 'asset' THEN 'ticker' WHEN 'date' THEN 'reference_date'
            ELSE column_name
        END,
        if(column_name = 'part', 'double', data_type)
    FROM pruned
), stages AS (
    SELECT 'read' AS stage, * EXCLUDE (kept) FROM declared
    UNION ALL SELECT 'pruned', * FROM pruned
    UNION ALL SELECT 'renamed', * FROM renamed
    UNION ALL SELECT 'enriched', * FROM renamed
    UNION ALL SELECT 'enriched', * FROM (VALUES
        (9, 'initial_date', 'string'),
        (10, 'mean_part_7_days', 'double'),
        (11, 'median_part_7_days', 'double'),
        (12, 'std_part_7_days', 'double'),
        (13, 'max_part_7_days', 'double'),
        (14, 'min_part_7_days', 'double')
    )
)
SELECT
    stage, row_number() OVER (PARTITION BY stage ORDER BY slot) AS position, column_name, data_type
FROM stages
