-- uses: typed_rows
SELECT * EXCLUDE (kind, query_transcript, exported_at, customer_name),
    customer_name AS customer,
    coalesce(lower(feature_request_flag) IN ('true', '1', 'yes'), false) AS flagged,
    coalesce(trim(client_experience_quality_score, E' \t\r\n') <> '', false) AS classified,
    CASE sentiment_score WHEN 'positive' THEN 2 WHEN 'neutral' THEN 1 WHEN 'negative' THEN 0 END
        AS sentiment_value
FROM typed_rows
WHERE kind = 'result'
