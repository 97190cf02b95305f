WITH shares AS (
    SELECT
        reference_date, part,
        part / nullif(sum(part) OVER (PARTITION BY reference_date), 0) AS share,
        row_number() OVER (PARTITION BY reference_date ORDER BY part DESC) AS position
    FROM ${daily_series}
)
SELECT
    reference_date, count(*) AS code_count, sum(part) AS total_part,
    sum(share * share) AS herfindahl, sum(share) FILTER (position <= 10) AS top10_share
FROM shares
GROUP BY reference_date
