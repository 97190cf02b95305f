WITH points AS (
    SELECT asset AS ticker, weight AS part
    FROM ${parsed_rows}
    WHERE cod IS NOT NULL AND asset IS NOT NULL AND date IS NOT NULL
)
SELECT * FROM ${box_figures}
