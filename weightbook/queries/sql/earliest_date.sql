SELECT min(date) AS initial_date, count(date) AS dated_row_count FROM raw_snapshots
