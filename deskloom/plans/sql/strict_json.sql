-- Every model reply and notes file, with its JSON type if it is strict JSON. DuckDB lets trailing
-- commas, NaN and Infinity pass, so they are looked for outside the strings.
WITH texts AS (
    SELECT DISTINCT 'reply' AS kind, coalesce(reply_text, '') AS raw,
        trim(regexp_replace(
            regexp_replace(trim(raw, E' \t\r\n'), '^```(json)?', ''), '```$', ''
        ), E' \t\r\n') AS cleaned
    FROM (SELECT reply_text FROM ticket_replies UNION SELECT reply_text FROM followup_replies)
    UNION
    SELECT 'file', coalesce(file_text, ''), coalesce(file_text, '') FROM note_files
)
SELECT *,
    CASE WHEN json_valid(cleaned) AND NOT regexp_matches(
        regexp_replace(cleaned, '"(?:[^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[}\]]|nan|inf'
    ) THEN cleaned END AS document,
    json_type(document) AS document_type
FROM texts
