-- uses: current_results
SELECT ticket_id, saved_at, ticket_name, feature_request_flag, feature_request_description,
    product_quality_score, product_quality_reason, sentiment_score,
    client_experience_quality_score, client_experience_quality_reason
FROM current_results
