-- uses: current_results
SELECT grouping(priority, channel, ticket_owner)::INT AS rolled_up,
    priority, channel, ticket_owner,
    count(*) AS tickets, count(*) FILTER (flagged) AS feature_requests,
    count(*) FILTER (product_quality_score = 'Low') AS low_quality,
    count(*) FILTER (client_experience_quality_score = 'Low') AS low_experience,
    coalesce(avg(sentiment_value), 1) AS avg_sentiment,
    coalesce(avg(seconds) / 3600, 0) AS avg_close_hours
FROM current_results
GROUP BY CUBE (priority, channel, ticket_owner)
HAVING count(*) > 0
