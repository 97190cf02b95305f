SELECT
    reference_date, if(change > 0, 'up', 'down') AS direction,
    row_number() OVER (PARTITION BY reference_date, direction ORDER BY abs(change) DESC, code)
        AS position,
    code, ticker, part, change
FROM ${daily_changes}
WHERE change <> 0
QUALIFY position <= 10
