SELECT segment, cod, asset, type, part, partAcum, theoricalQty, date
FROM raw_snapshots
WHERE regexp_full_match(date, '[0-9-]+')
