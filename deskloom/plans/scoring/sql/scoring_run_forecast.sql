-- uses: enrichment_worklist, current_tickets
WITH pending AS (
    SELECT count(*) AS tickets,
        coalesce(sum(length(trim(query_transcript, E' \t\r\n'))), 0)::BIGINT AS chars
    FROM current_tickets JOIN enrichment_worklist USING (ticket_id)
    WHERE state IN ('retry', 'fresh')
),
begun AS (
    SELECT ticket_id, arg_min(model_name, attempt) AS first_model,
        min(attempt) FILTER (outcome = 'ok' AND attempt BETWEEN 1 AND 3) AS success
    FROM ticket_replies
    GROUP BY ticket_id
),
past AS (
    SELECT first_model AS model_name, success,
        coalesce(sum(latency_ms) FILTER (attempt BETWEEN 1 AND coalesce(success, 3)), 0) / 1000
            + [0, 5, 15, 30][coalesce(success, 4)] AS seconds
    FROM begun JOIN (SELECT DISTINCT * FROM ticket_replies) USING (ticket_id)
    GROUP BY ticket_id, first_model, success
)
SELECT model_name, count(*) AS past_tickets, count(success) / count(*) AS answered_share,
    (SELECT tickets FROM pending) AS pending_tickets,
    (SELECT chars FROM pending) AS transcript_chars,
    avg(coalesce(success, 3)) * (SELECT tickets FROM pending) AS expected_requests,
    greatest(avg(coalesce(success, 3)) / 600, avg(seconds) / 60 / 64)
        * (SELECT tickets FROM pending) AS expected_minutes
FROM past
GROUP BY model_name
