-- uses: current_results
SELECT ticket_id, created, week, flagged, sentiment_value AS sentiment_num, customer,
    seconds AS ttc_seconds
FROM current_results
