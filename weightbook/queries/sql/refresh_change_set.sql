WITH versions AS (
    SELECT *, false AS is_new FROM ${refine_snapshots}
    UNION ALL
    SELECT *, true FROM ${refined_after_merge}
), contents AS (
    SELECT code, reference_date, is_new, (
        ticker, type, theoricalQty, round(part, 6), round(mean_part_7_days, 6),
        round(median_part_7_days, 6), round(std_part_7_days, 6), round(max_part_7_days, 6),
        round(min_part_7_days, 6)
    ) AS content
    FROM versions
), pairs AS (
    SELECT
        code, reference_date,
        list_sort(list(content) FILTER (NOT is_new)) AS old_rows,
        list_sort(list(content) FILTER (is_new)) AS new_rows,
        count(*) FILTER (NOT is_new) AS rows_before,
        count(*) FILTER (is_new) AS rows_after
    FROM contents
    GROUP BY ALL
)
SELECT
    code, reference_date,
    CASE WHEN rows_before = 0 THEN 'added' WHEN rows_after = 0 THEN 'removed' ELSE 'restated' END
        AS change,
    rows_before, rows_after
FROM pairs
WHERE old_rows IS DISTINCT FROM new_rows
