SELECT
    day AS reference_date,
    count(DISTINCT (object_key, landed_at)) AS uploads,
    count(DISTINCT (object_key, landed_at)) FILTER (delay > 1) AS late_uploads,
    count(*) FILTER (delay > 1) AS late_rows,
    max(delay) AS max_delay_days,
    min(landed_at) AS first_landed_at,
    max(landed_at) AS last_landed_at
FROM (SELECT *, landed_at::DATE - day AS delay FROM ${parsed_rows})
WHERE day IS NOT NULL
GROUP BY day
