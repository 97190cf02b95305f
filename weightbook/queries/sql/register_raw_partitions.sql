SELECT date, location, false AS added FROM raw_partitions
UNION ALL
SELECT *, true FROM ${discover_date_partitions} ANTI JOIN raw_partitions USING (date)
