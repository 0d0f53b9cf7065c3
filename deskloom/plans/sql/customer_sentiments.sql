-- uses: current_results
SELECT customer, count(*) AS tickets,
    count(*) FILTER (sentiment_value = 2) AS positive,
    count(*) FILTER (sentiment_value = 1) AS neutral,
    count(*) FILTER (sentiment_value = 0) AS negative,
    sum(sentiment_value)::DOUBLE / count(*) AS avg_sentiment,
    CASE
        WHEN avg_sentiment >= 1.5 THEN 'Positive'
        WHEN avg_sentiment >= 0.8 THEN 'Neutral'
        ELSE 'Negative'
    END AS label
FROM current_results
WHERE customer IS NOT NULL AND sentiment_value IS NOT NULL
GROUP BY customer
