-- uses: strict_json
-- For a reply that is one JSON object, `fields` maps each key to its last value.
WITH last_values AS (
    SELECT raw, entry.key, arg_max_null(entry.value ->> '$', entry.id) AS text
    FROM strict_json, json_each(document) AS entry
    WHERE kind = 'reply' AND document_type = 'OBJECT'
    GROUP BY ALL
),
objects AS (
    SELECT raw, map_from_entries(list((key, text))) AS fields FROM last_values GROUP BY raw
)
SELECT raw, cleaned, coalesce(document_type = 'OBJECT', false) AS parses, fields
FROM strict_json LEFT JOIN objects USING (raw)
WHERE kind = 'reply'
