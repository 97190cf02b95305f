WITH latest AS (
    SELECT * FROM ${portfolio_holdings}
    WHERE reference_date < DATE '2024-01-31'
    QUALIFY reference_date = max(reference_date) OVER (PARTITION BY portfolio_id)
), pairs AS (
    SELECT
        own.portfolio_id, other.portfolio_id AS other_portfolio_id,
        round(sum(least(own.part, other.part)), 6) AS overlap, count(*) AS common_codes
    FROM latest own JOIN latest other USING (code)
    WHERE own.portfolio_id <> other.portfolio_id
    GROUP BY ALL
)
SELECT
    portfolio_id,
    row_number() OVER (PARTITION BY portfolio_id ORDER BY overlap DESC, other_portfolio_id)
        AS position,
    other_portfolio_id, overlap, common_codes
FROM pairs
WHERE overlap > 0
QUALIFY position <= 5
