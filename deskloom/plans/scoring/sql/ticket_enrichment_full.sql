-- uses: current_tickets, fresh_scores
SELECT ticket_id, ticket_name, speed_percentile_score, fresh_scores.* EXCLUDE (ticket_id)
FROM current_tickets JOIN fresh_scores USING (ticket_id)
WHERE has_transcript
