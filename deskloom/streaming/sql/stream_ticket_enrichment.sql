-- uses: current_results, fresh_scores
SELECT * FROM fresh_scores
WHERE ticket_id IN (SELECT ticket_id FROM tickets WHERE trim(query_transcript, E' \t\r\n') <> '')
    AND ticket_id NOT IN (SELECT ticket_id FROM current_results WHERE classified)
