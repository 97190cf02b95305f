SELECT * REPLACE (nullif(date, '') AS date) FROM ${merged_rows}
