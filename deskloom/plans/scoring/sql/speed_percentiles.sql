-- uses: current_tickets
SELECT ticket_id, seconds AS ttc_seconds, speed_percentile_score FROM current_tickets
