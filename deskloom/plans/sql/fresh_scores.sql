-- uses: parsed_replies
-- What three requests would give for each ticket id.
WITH first_answers AS (
    SELECT * EXCLUDE (attempt) FROM parsed_replies WHERE attempt BETWEEN 1 AND 3
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY attempt) = 1
)
SELECT * REPLACE (
    coalesce(status, 'API_ERROR') AS status,
    if(status IS NULL, 'API_ERROR', product_quality_reason) AS product_quality_reason,
    if(status IS NULL, 'API_ERROR', client_experience_quality_reason)
        AS client_experience_quality_reason
)
FROM (SELECT DISTINCT ticket_id FROM tickets) LEFT JOIN first_answers USING (ticket_id)
