WITH frames AS (
    SELECT
        cod AS code,
        count(*) OVER frame AS size,
        count(date) OVER frame > count(DISTINCT date) OVER frame AS crowded,
        coalesce(max(day) OVER frame - min(day) OVER frame, 0) AS span
    FROM ${parsed_rows}
    WHERE cod IS NOT NULL
    WINDOW frame AS (PARTITION BY cod ORDER BY date NULLS FIRST ROWS 6 PRECEDING)
    QUALIFY date IS NOT NULL
)
SELECT
    code, count(*) AS frames, count(*) FILTER (size < 7) AS short_frames,
    count(*) FILTER (crowded) AS crowded_frames, count(*) FILTER (span > 14) AS stretched_frames,
    max(span) AS max_span_days
FROM frames
GROUP BY code
