SELECT code, reference_date, location, false AS added FROM refined_partitions
UNION ALL
SELECT *, true
FROM ${discover_nested_partitions} ANTI JOIN refined_partitions USING (code, reference_date)
