SELECT
    date, day IS NOT NULL AS valid_date, count(*) AS row_count,
    count(DISTINCT object_key) AS file_count, count(DISTINCT cod) AS code_count,
    count(*) - count(cod) AS null_codes, count(*) - count(asset) AS null_tickers,
    count(*) - count(part) AS null_parts, count(part) - count(weight) AS unreadable_parts
FROM ${parsed_rows}
GROUP BY date, day
