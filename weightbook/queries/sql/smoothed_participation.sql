WITH RECURSIVE days AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY code ORDER BY reference_date) AS place
    FROM ${daily_series}
), smoothed AS (
    SELECT code, place, reference_date, part, part AS m, 0::DOUBLE AS v FROM days WHERE place = 1
    UNION ALL
    SELECT
        days.code, days.place, days.reference_date, days.part,
        m + 0.25 * (days.part - m), 0.75 * (v + 0.25 * (days.part - m) ** 2)
    FROM smoothed JOIN days ON days.code = smoothed.code AND days.place = smoothed.place + 1
)
SELECT code, reference_date, part, m AS smoothed_mean, sqrt(v) AS smoothed_std FROM smoothed
