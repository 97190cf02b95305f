-- Selecting the watched changes first keeps the join from pairing all securities.
WITH changes AS ${daily_changes}, watched AS MATERIALIZED (
    SELECT * FROM changes WHERE code IN (SELECT code FROM watchlist)
)
SELECT
    watched.code AS watched_code, other.code, count(*) AS common_days,
    CASE WHEN count(DISTINCT watched.change) > 1 AND count(DISTINCT other.change) > 1
        THEN corr(watched.change, other.change) END AS correlation
FROM watched JOIN changes AS other USING (reference_date)
WHERE watched.code <> other.code
GROUP BY watched.code, other.code
HAVING count(*) >= 20
