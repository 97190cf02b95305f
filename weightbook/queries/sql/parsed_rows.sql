-- Raw rows with the weight as a number and the date as a day, each null if unreadable.
SELECT
    *,
    try_cast(replace(part, ',', '.') AS DOUBLE) AS weight,
    CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND date >= '0001'
        THEN try_cast(date AS DATE) END AS day
FROM raw_snapshots
