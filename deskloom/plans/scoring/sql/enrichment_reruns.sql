-- uses: current_tickets, parsed_replies
WITH RECURSIVE progress AS (
    SELECT ticket_id, 0 AS runs, 0 AS requests, false AS classified, NULL::VARCHAR AS status,
        NULL::VARCHAR AS client_experience_quality_score
    FROM current_tickets
    WHERE has_transcript
    UNION ALL
    SELECT p.ticket_id, runs + 1, coalesce(attempt, requests + 3),
        coalesce(trim(r.client_experience_quality_score, E' \t\r\n') <> '', false),
        coalesce(r.status, 'API_ERROR'), r.client_experience_quality_score
    FROM progress AS p
    LEFT JOIN parsed_replies AS r
        ON r.ticket_id = p.ticket_id AND attempt BETWEEN requests + 1 AND requests + 3
    WHERE NOT classified AND runs < 4
    QUALIFY row_number() OVER (PARTITION BY p.ticket_id ORDER BY attempt) = 1
)
SELECT * FROM progress QUALIFY runs = max(runs) OVER (PARTITION BY ticket_id)
