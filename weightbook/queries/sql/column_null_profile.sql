WITH counts AS (
    SELECT
        unnest(['segment', 'cod', 'asset', 'type', 'part', 'partAcum', 'theoricalQty', 'date'])
            AS column_name,
        unnest(range(1, 9)) AS position,
        unnest([segment, cod, asset, type, part, partAcum, theoricalQty, date]) AS non_null_count
    FROM ${non_null_counts}
)
SELECT
    *,
    (SELECT count(*) FROM raw_snapshots) - non_null_count AS null_count,
    column_name NOT IN ('segment', 'partAcum') AS essential,
    essential OR non_null_count > 0 AS kept
FROM counts
