WITH placed AS (
    SELECT model_name, outcome,
        time_bucket(INTERVAL 15 MINUTE, requested_at) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start
    FROM (SELECT DISTINCT * FROM ticket_replies)
)
SELECT window_start, model_name, count(*) AS requests, count(*) FILTER (outcome <> 'ok') AS failed,
    failed / requests AS failure_share
FROM placed
GROUP BY window_start, model_name
