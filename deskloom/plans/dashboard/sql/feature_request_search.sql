-- uses: current_results
SELECT search_text, ticket_id, ticket_name AS ticket, created,
    feature_request_description AS feature_request,
    row_number() OVER (PARTITION BY search_text ORDER BY created NULLS LAST, ticket_id) AS place
FROM current_results
JOIN unnest(['export', 'Sign-On', '80%', 'ZEPHRÄ']) AS searches(search_text)
    ON contains(lower(ticket_name), lower(search_text))
    OR contains(lower(feature_request_description), lower(search_text))
WHERE flagged
