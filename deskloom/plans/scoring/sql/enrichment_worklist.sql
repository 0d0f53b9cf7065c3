-- uses: current_tickets, current_results
SELECT ticket_id,
    CASE
        WHEN classified THEN 'done'
        WHEN NOT has_transcript THEN 'skipped'
        WHEN saved_at IS NOT NULL THEN 'retry'
        ELSE 'fresh'
    END AS state,
    (SELECT count(DISTINCT saved_at) FROM ticket_results AS r WHERE r.ticket_id = t.ticket_id)
        AS saves,
    saved_at AS last_saved_at
FROM current_tickets AS t LEFT JOIN current_results USING (ticket_id)
