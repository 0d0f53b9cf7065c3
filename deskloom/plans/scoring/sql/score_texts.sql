-- uses: current_results
SELECT ticket_id, saved_at, classified, score_column, score_text
FROM current_results
UNPIVOT INCLUDE NULLS (score_text FOR score_column IN (
    product_quality_score, sentiment_score, client_experience_quality_score
))
