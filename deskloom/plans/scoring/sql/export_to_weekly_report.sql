-- uses: current_tickets, fresh_scores
SELECT week, count(*) AS tickets, count(*) FILTER (status <> 'OK') AS errors,
    count(*) FILTER (lower(feature_request_flag) IN ('true', '1', 'yes')) AS feature_requests,
    count(*) FILTER (product_quality_score = 'Low') AS low_quality,
    count(*) FILTER (client_experience_quality_score = 'Low') AS low_experience,
    avg(list_position(['negative', 'neutral', 'positive'], sentiment_score) - 1) AS avg_sentiment,
    avg(tenths) / 10 AS avg_percentile
FROM current_tickets JOIN fresh_scores USING (ticket_id)
WHERE has_transcript
GROUP BY week
