-- uses: current_results
WITH gaps AS (
    SELECT *, created > lag(created) OVER (PARTITION BY customer ORDER BY created, ticket_id)
        + INTERVAL 72 HOUR AS after_pause
    FROM current_results
    WHERE customer IS NOT NULL AND created IS NOT NULL
),
runs AS (
    SELECT *,
        count(*) FILTER (after_pause) OVER (PARTITION BY customer ORDER BY created, ticket_id)
            AS episode,
        row_number() OVER (PARTITION BY customer ORDER BY created, ticket_id) AS place
    FROM gaps
)
SELECT customer, arg_min(ticket_id, place) AS first_ticket_id, min(created) AS started,
    max(created) AS ended, count(*) AS tickets,
    count(*) FILTER (client_experience_quality_score = 'Low') AS low_experience,
    arg_min(sentiment_value, place) AS first_sentiment,
    arg_max(sentiment_value, place) AS last_sentiment
FROM runs
GROUP BY customer, episode
HAVING count(*) > 1
