-- uses: reply_objects
WITH marked AS (
    SELECT DISTINCT ticket_id, attempt, parses, fields,
        CASE WHEN NOT parses THEN 'PARSE_ERROR: ' || left(cleaned, 300) END AS marker
    FROM ticket_replies JOIN reply_objects ON raw = coalesce(reply_text, '')
    WHERE outcome = 'ok'
)
SELECT ticket_id, attempt, if(parses, 'OK', 'PARSE_ERROR') AS status,
    fields['feature_request_flag'] AS feature_request_flag,
    fields['feature_request_description'] AS feature_request_description,
    fields['product_quality_score'] AS product_quality_score,
    coalesce(marker, fields['product_quality_reason']) AS product_quality_reason,
    fields['sentiment_score'] AS sentiment_score,
    fields['client_experience_quality_score'] AS client_experience_quality_score,
    coalesce(marker, fields['client_experience_quality_reason'])
        AS client_experience_quality_reason
FROM marked
