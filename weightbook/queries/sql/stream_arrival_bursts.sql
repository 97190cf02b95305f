WITH pauses AS (
    SELECT received_at, received_at - lag(received_at) OVER (ORDER BY received_at) AS pause
    FROM arrival_events
), numbered AS (
    SELECT
        received_at,
        count(*) FILTER (pause > INTERVAL 300 SECOND) OVER (ORDER BY received_at) AS burst
    FROM pauses
)
SELECT min(received_at) AS started_at, max(received_at) AS ended_at, count(*) AS deliveries
FROM numbered
GROUP BY burst
