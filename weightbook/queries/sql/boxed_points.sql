-- The rows of a relation named points, each with its ticker's quartiles and its outlier side.
WITH sorted AS (
    SELECT ticker, count(*) AS n, list(part ORDER BY part) AS parts
    FROM points
    WHERE isfinite(part)
    GROUP BY ticker
), quartiles AS (
    SELECT ticker, n, list_transform(
        list_transform([0.25, 0.5, 0.75], lambda p: least(greatest(n * p::DOUBLE + 0.5, 1), n)),
        lambda r: parts[floor(r)::BIGINT]
            + (r - floor(r)) * (parts[ceil(r)::BIGINT] - parts[floor(r)::BIGINT])
    ) AS q
    FROM sorted
)
SELECT points.*, n, q[1] AS q1, q[2] AS median, q[3] AS q3, CASE
    WHEN part < q1 - 1.5 * (q3 - q1) - 1e-9 THEN 'low'
    WHEN part > q3 + 1.5 * (q3 - q1) + 1e-9 THEN 'high'
END AS side
FROM points JOIN quartiles USING (ticker)
WHERE isfinite(part)
