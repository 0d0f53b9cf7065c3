-- uses: current_tickets
WITH offered AS (
    SELECT DISTINCT ticket_id, attempt, coalesce(outcome, 'missing') AS outcome
    FROM (SELECT ticket_id, unnest([1, 2, 3]) AS attempt FROM current_tickets WHERE has_transcript)
    LEFT JOIN ticket_replies USING (ticket_id, attempt)
),
made AS (
    FROM offered
    QUALIFY attempt
        <= coalesce(min(attempt) FILTER (outcome = 'ok') OVER (PARTITION BY ticket_id), 3)
)
SELECT ticket_id, count(*)::INT AS requests,
    (count(*) FILTER (outcome = 'rate_limited'))::INT AS rate_limited,
    (count(*) FILTER (outcome NOT IN ('ok', 'rate_limited')))::INT AS other_failures,
    bool_or(outcome = 'ok') AS answered,
    sum(if(outcome = 'ok', 0, 5 * attempt))::INT AS wait_seconds
FROM made
GROUP BY ticket_id
