-- uses: current_results
SELECT week, strftime(week, '%d %b') AS week_label,
    count(*) FILTER (client_experience_quality_score = 'High') AS high,
    count(*) FILTER (client_experience_quality_score = 'Medium') AS medium,
    count(*) FILTER (client_experience_quality_score = 'Low') AS low
FROM current_results
WHERE week IS NOT NULL AND client_experience_quality_score <> ''
GROUP BY week
