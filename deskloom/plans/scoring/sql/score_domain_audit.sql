-- uses: score_texts, valid_scores
SELECT s.score_column, score_text AS found, count(*) AS tickets, min(saved_at) AS first_saved_at,
    max(saved_at) AS last_saved_at, valid_text AS suggestion
FROM score_texts AS s
LEFT JOIN valid_scores AS v
    ON v.score_column = s.score_column AND lower(valid_text) = lower(trim(score_text, E' \t\r\n'))
WHERE score_text IS DISTINCT FROM valid_text
GROUP BY ALL
