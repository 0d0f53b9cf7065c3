-- uses: current_tickets, current_results
SELECT
    CASE WHEN tenths < 330 THEN 'Fast' WHEN tenths < 660 THEN 'Average'
        WHEN tenths >= 660 THEN 'Slow' ELSE 'Unknown' END AS speed_band,
    client_experience_quality_score AS experience, count(*) AS tickets,
    count(*) / sum(count(*)) OVER (PARTITION BY speed_band) AS band_share,
    avg(sentiment_value) AS avg_sentiment
FROM current_tickets JOIN current_results USING (ticket_id)
WHERE experience IN ('High', 'Medium', 'Low')
GROUP BY speed_band, experience
