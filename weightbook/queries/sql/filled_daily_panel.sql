WITH series AS ${daily_series}, spans AS (
    SELECT code, min(reference_date) AS first_day, max(reference_date) AS last_day
    FROM series
    GROUP BY code
), panel AS (
    SELECT code, reference_date
    FROM spans JOIN ${trading_days} ON reference_date BETWEEN first_day AND last_day
)
SELECT
    panel.code, panel.reference_date, part, series.reference_date AS observed_date,
    panel.reference_date <> observed_date AS carried
FROM panel ASOF JOIN series
    ON panel.code = series.code AND panel.reference_date >= series.reference_date
