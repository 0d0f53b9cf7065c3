-- uses: current_results
SELECT ticket_id, ticket_name AS ticket, strftime(created, '%d %b %Y') AS date_text,
    feature_request_description AS feature_request,
    row_number() OVER (ORDER BY date_text NULLS LAST, ticket_id) AS place,
    (place + 19) // 20 AS page,
    row_number() OVER (ORDER BY created NULLS LAST, ticket_id) AS time_place
FROM current_results
WHERE flagged
