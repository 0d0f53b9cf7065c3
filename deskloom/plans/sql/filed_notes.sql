-- uses: strict_json
-- One row per note of a good file, with each key's last JSON value, and one per bad file.
WITH checked AS (
    SELECT file_id, owner_email, json_extract(document, '$[*]') AS items,
        coalesce(document_type = 'ARRAY', false)
            AND len(list_filter(items, lambda item: json_type(item) IS DISTINCT FROM 'OBJECT')) = 0
            AS good
    FROM note_files JOIN strict_json ON kind = 'file' AND raw = coalesce(file_text, '')
),
notes AS (
    SELECT file_id, owner_email, unnest(items) AS item,
        generate_subscripts(items, 1) - 1 AS note_index
    FROM checked
    WHERE good
),
last_values AS (
    SELECT file_id, note_index, entry.key, arg_max_null(entry.value, entry.id) AS content
    FROM notes, json_each(item) AS entry
    GROUP BY ALL
),
objects AS (
    SELECT file_id, note_index, map_from_entries(list((key, content))) AS note
    FROM last_values
    GROUP BY ALL
)
SELECT file_id, note_index, 'ok' AS status, owner_email, note
FROM notes LEFT JOIN objects USING (file_id, note_index)
UNION ALL
SELECT file_id, -1, 'bad_file', owner_email, NULL FROM checked WHERE NOT good
