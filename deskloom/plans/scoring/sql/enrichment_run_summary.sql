-- uses: score_texts
WITH counts AS (
    SELECT score_column AS measure, score_text AS score, count(*) AS tickets
    FROM score_texts
    WHERE score_text <> ''
    GROUP BY ALL
    UNION ALL
    SELECT 'feature_request_flag', 'flagged', count(*) FILTER (flagged) FROM current_results
)
SELECT *, (row_number() OVER (PARTITION BY measure ORDER BY tickets DESC, score))::INT AS place,
    (SELECT count(*) FROM current_results) AS total
FROM counts
