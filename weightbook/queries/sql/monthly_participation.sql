SELECT
    code, date_trunc('month', reference_date)::DATE AS month_start, count(*) AS observations,
    arg_min(part, reference_date) AS first_part, arg_max(part, reference_date) AS last_part,
    max(part) AS max_part, min(part) AS min_part, avg(part) AS mean_part
FROM ${daily_series}
GROUP BY code, month_start
