-- uses: current_results
SELECT week, count(*) AS tickets, count(*) FILTER (flagged) AS feature_requests,
    count(*) FILTER (product_quality_score = 'Low') AS low_quality,
    count(*) FILTER (client_experience_quality_score = 'Low') AS low_experience
FROM current_results
WHERE week IS NOT NULL
GROUP BY week
