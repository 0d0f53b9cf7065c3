-- uses: current_results
WITH totals AS (
    SELECT count(*) AS total_tickets, count(*) FILTER (flagged) AS feature_requests,
        count(*) FILTER (product_quality_score = 'Low') AS low_quality,
        count(*) FILTER (client_experience_quality_score = 'Low') AS low_experience,
        coalesce(avg(sentiment_value), 1) AS avg_sentiment,
        coalesce(avg(seconds) / 3600, 0) AS avg_close_hours
    FROM current_results
)
SELECT *, avg_sentiment * 50 AS sentiment_gauge,
    CASE WHEN sentiment_gauge >= 66 THEN 'good' WHEN sentiment_gauge >= 33 THEN 'warn' ELSE 'bad'
    END AS sentiment_zone,
    CASE WHEN avg_close_hours < 2 THEN 'good' WHEN avg_close_hours < 4 THEN 'warn' ELSE 'bad'
    END AS close_zone,
    round_even(sentiment_gauge, 1) AS sentiment_display,
    round_even(avg_close_hours, 1) AS close_display,
    (SELECT count(*) FROM meeting_notes) AS meetings
FROM totals
