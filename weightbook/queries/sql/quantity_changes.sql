WITH quantities AS (
    SELECT code, reference_date, try_cast(replace(theoricalQty, '.', '') AS BIGINT) AS quantity
    FROM ${daily_series}
    WHERE regexp_full_match(replace(theoricalQty, '.', ''), '[0-9]{1,18}')
)
SELECT
    *, lag(reference_date) OVER days AS previous_date, lag(quantity) OVER days AS previous_quantity,
    quantity / nullif(previous_quantity, 0) AS ratio
FROM quantities
WINDOW days AS (PARTITION BY code ORDER BY reference_date)
QUALIFY quantity <> previous_quantity
