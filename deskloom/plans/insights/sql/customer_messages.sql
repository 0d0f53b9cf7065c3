-- uses: current_tickets
WITH split AS (
    SELECT ticket_id, regexp_split_to_array(trim(query_transcript, E' \t\r\n'), '\r?\n') AS texts
    FROM current_tickets
    WHERE has_transcript
),
lines AS (
    SELECT ticket_id, unnest(texts) AS line, generate_subscripts(texts, 1) AS place FROM split
),
numbered AS (
    SELECT *, nullif(regexp_extract(line, '^(Customer|Agent):', 1), '') AS opener,
        count(opener) OVER (PARTITION BY ticket_id ORDER BY place) AS message
    FROM lines
),
messages AS (
    SELECT ticket_id, message, max(opener) AS speaker, trim(string_agg(
        regexp_replace(line, '^(Customer|Agent):', ''), E'\n' ORDER BY place
    ), E' \t\r\n') AS text
    FROM numbered
    GROUP BY ALL
)
SELECT ticket_id, (count(*) FILTER (speaker = 'Customer'))::INT AS customer_messages,
    (count(*) FILTER (speaker = 'Agent'))::INT AS agent_messages,
    coalesce(string_agg(text, E'\n' ORDER BY message) FILTER (speaker = 'Customer'), '')
        AS customer_text,
    arg_max(speaker, message) AS last_speaker
FROM messages
GROUP BY ticket_id
