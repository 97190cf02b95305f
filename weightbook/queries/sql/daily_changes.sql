-- Each security's change in weight since the trading day before, where it has both days.
WITH series AS ${daily_series}
SELECT today.*, round(today.part - earlier.part, 6) AS change
FROM series AS today
JOIN ${trading_days} AS days USING (reference_date)
JOIN series AS earlier ON earlier.code = today.code AND earlier.reference_date = days.previous_date
