SELECT
    cod AS code, day AS reference_date, asset AS ticker, type, weight AS part, theoricalQty,
    landed_at, count(*) OVER (PARTITION BY cod, day) AS candidates
FROM ${parsed_rows}
WHERE cod IS NOT NULL AND day IS NOT NULL AND weight BETWEEN 0 AND 100
QUALIFY 1 = row_number() OVER (
    PARTITION BY cod, day
    ORDER BY landed_at DESC, weight DESC, asset DESC NULLS LAST, type DESC NULLS LAST,
        theoricalQty DESC NULLS LAST
)
