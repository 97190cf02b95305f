-- The box plot of a relation named points.
SELECT
    ticker, n, q1, median, q3,
    min(part) FILTER (side IS NULL) AS lower_whisker,
    max(part) FILTER (side IS NULL) AS upper_whisker,
    count(side) AS n_outliers
FROM ${boxed_points}
GROUP BY ALL
