WITH series AS ${daily_series}, days AS ${trading_days}, earlier AS (
    SELECT code, days.reference_date, part AS was
    FROM series JOIN days ON series.reference_date = days.previous_date
)
SELECT
    reference_date, previous_date,
    count(*) FILTER (was IS NULL) AS entered,
    count(*) FILTER (part IS NULL) AS exited,
    count(part + was) AS stayed,
    sum(abs(coalesce(part, 0) - coalesce(was, 0))) / 2 AS turnover
FROM (SELECT * FROM series FULL JOIN earlier USING (code, reference_date))
JOIN days USING (reference_date)
WHERE previous_date IS NOT NULL
GROUP BY reference_date, previous_date
