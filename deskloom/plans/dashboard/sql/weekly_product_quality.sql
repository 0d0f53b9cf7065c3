-- uses: current_results
SELECT week, strftime(week, '%d %b') AS week_label,
    count(*) FILTER (product_quality_score = 'High') AS high,
    count(*) FILTER (product_quality_score = 'Medium') AS medium,
    count(*) FILTER (product_quality_score = 'Low') AS low,
    count(*) FILTER (product_quality_score = 'Null') AS not_relevant
FROM current_results
WHERE week IS NOT NULL AND product_quality_score <> ''
GROUP BY week
