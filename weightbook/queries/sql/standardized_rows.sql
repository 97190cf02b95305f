SELECT
    segment, cod AS code, asset AS ticker, type, weight AS part, partAcum, theoricalQty,
    date AS reference_date
FROM ${parsed_rows}
