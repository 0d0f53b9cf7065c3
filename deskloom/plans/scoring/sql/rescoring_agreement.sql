-- uses: ticket_enrichment_full, score_texts, valid_scores
WITH fresh AS (
    SELECT ticket_id, score_column, fresh_text
    FROM (FROM ticket_enrichment_full WHERE status = 'OK')
    UNPIVOT INCLUDE NULLS (fresh_text FOR score_column IN (
        product_quality_score, sentiment_score, client_experience_quality_score
    ))
),
counts AS (
    SELECT s.score_column, coalesce(a.valid_text, 'other') AS stored_score,
        coalesce(b.valid_text, 'other') AS fresh_score, count(*) AS tickets
    FROM score_texts AS s
    JOIN fresh USING (ticket_id, score_column)
    LEFT JOIN valid_scores AS a ON a.score_column = s.score_column AND a.valid_text = score_text
    LEFT JOIN valid_scores AS b ON b.score_column = s.score_column AND b.valid_text = fresh_text
    WHERE classified
    GROUP BY ALL
)
SELECT *,
    sum(if(stored_score = fresh_score AND fresh_score <> 'other', tickets, 0)) OVER same_score
        / sum(tickets) OVER same_score AS agreement
FROM counts
WINDOW same_score AS (PARTITION BY score_column)
