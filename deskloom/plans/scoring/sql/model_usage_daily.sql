-- uses: parsed_replies
SELECT requested_at::DATE AS request_date, model_name, count(*) AS requests,
    count(DISTINCT ticket_id) AS tickets,
    count(*) FILTER (outcome = 'rate_limited') AS rate_limited,
    count(*) FILTER (outcome NOT IN ('ok', 'rate_limited')) AS other_failures,
    count(*) FILTER (status = 'PARSE_ERROR') AS parse_errors,
    coalesce(sum(length(reply_text)) FILTER (outcome = 'ok'), 0)::BIGINT AS reply_chars,
    avg(latency_ms) FILTER (outcome = 'ok') AS avg_latency_ms
FROM (SELECT DISTINCT * FROM ticket_replies) LEFT JOIN parsed_replies USING (ticket_id, attempt)
GROUP BY ALL
