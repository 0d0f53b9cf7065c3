WITH ready AS (
    SELECT ticket_id, min(exported_at) AS ready_at
    FROM tickets
    WHERE trim(query_transcript, E' \t\r\n') <> ''
    GROUP BY ticket_id
),
classified AS (
    SELECT ticket_id, min(saved_at) AS classified_at
    FROM ticket_results
    WHERE trim(client_experience_quality_score, E' \t\r\n') <> ''
    GROUP BY ticket_id
)
SELECT * FROM ready LEFT JOIN classified USING (ticket_id)
WHERE classified_at IS NULL OR classified_at > ready_at + INTERVAL 24 HOUR
