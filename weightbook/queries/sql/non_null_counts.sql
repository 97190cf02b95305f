SELECT
    count(segment) AS segment,
    count(cod) AS cod,
    count(asset) AS asset,
    count(type) AS type,
    count(part) AS part,
    count(partAcum) AS partAcum,
    count(theoricalQty) AS theoricalQty,
    count(date) AS date
FROM raw_snapshots
