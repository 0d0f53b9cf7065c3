-- uses: ticket_enrichment_full, current_results
WITH scored AS (
    SELECT ticket_id, if(saved_at IS NULL, 'inserted', 'replaced') AS origin,
        fresh.* EXCLUDE (ticket_id)
    FROM ticket_enrichment_full AS fresh LEFT JOIN current_results USING (ticket_id)
    WHERE classified IS NOT TRUE
)
SELECT * FROM scored
UNION ALL BY NAME
SELECT ticket_id, 'kept' AS origin, ticket_name, feature_request_flag, feature_request_description,
    product_quality_score, product_quality_reason, sentiment_score,
    client_experience_quality_score, client_experience_quality_reason
FROM current_results ANTI JOIN scored USING (ticket_id)
