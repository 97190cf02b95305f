SELECT row_number() OVER (ORDER BY reference_date, code, place) AS position, * EXCLUDE (place, day)
FROM ${framed_series}
QUALIFY position <= 5
