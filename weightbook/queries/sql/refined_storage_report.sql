SELECT
    code,
    count(DISTINCT reference_date) AS folders,
    count(*) AS file_count,
    count(DISTINCT reference_date) FILTER (neighbours > 1) AS crowded_folders,
    sum(size_bytes)::BIGINT AS total_bytes,
    max(size_bytes) AS largest_bytes
FROM (
    SELECT *, count(*) OVER (PARTITION BY code, reference_date) AS neighbours
    FROM ${live_refined_files}
)
GROUP BY code
