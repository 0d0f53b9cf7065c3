-- uses: current_results, typed_notes
SELECT customer, count(ticket_id) AS tickets, count(*) FILTER (flagged) AS feature_requests,
    count(*) FILTER (product_quality_score = 'Low') AS low_quality,
    count(*) FILTER (client_experience_quality_score = 'Low') AS low_experience,
    avg(sentiment_value) AS avg_sentiment, avg(seconds) / 3600 AS avg_close_hours,
    max(created) AS last_created, count(note_seq) AS notes,
    count(*) FILTER (pending) AS pending_follow_ups, max(note_day) AS last_meeting
FROM (FROM current_results UNION ALL BY NAME FROM typed_notes)
WHERE customer IS NOT NULL
GROUP BY customer
