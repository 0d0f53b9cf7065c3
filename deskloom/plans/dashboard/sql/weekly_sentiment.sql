-- uses: current_results
SELECT week, strftime(week, '%d %b') AS week_label,
    count(*) FILTER (sentiment_score = 'positive') AS positive,
    count(*) FILTER (sentiment_score = 'neutral') AS neutral,
    count(*) FILTER (sentiment_score = 'negative') AS negative
FROM current_results
WHERE week IS NOT NULL AND sentiment_score <> ''
GROUP BY week
