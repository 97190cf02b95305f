WITH days AS (
    SELECT date, try_cast(date AS DATE) AS day, row_number() OVER (ORDER BY date) AS number
    FROM trading_calendar
    WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        AND date >= '0001' AND try_cast(date AS DATE) < DATE '2024-02-01'
), delivered AS (
    SELECT DISTINCT portfolio_id, day, number
    FROM (FROM raw_snapshots UNION ALL BY NAME FROM incoming_snapshots)
    JOIN portfolio_files USING (object_key)
    JOIN days USING (date)
    WHERE portfolio_id IS NOT NULL
)
SELECT
    portfolio_id, days.day AS reference_date, max(delivered.day) AS last_delivered,
    min(days.number - delivered.number) AS days_missing
FROM delivered JOIN days ON days.day >= delivered.day
GROUP BY portfolio_id, days.day
HAVING days_missing > 0
