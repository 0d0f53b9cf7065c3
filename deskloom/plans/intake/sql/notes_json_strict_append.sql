-- uses: filed_notes
WITH offered AS (
    SELECT owner_email, file_id, note_index, note['source_doc'] ->> '$' AS source_doc
    FROM filed_notes
    WHERE json_type(note['source_doc']) = 'VARCHAR'
        AND owner_email NOT IN (SELECT owner_email FROM filed_notes WHERE status = 'bad_file')
),
taken AS (
    FROM offered ANTI JOIN meeting_notes USING (owner_email, source_doc)
    QUALIFY row_number() OVER (
        PARTITION BY owner_email, source_doc ORDER BY file_id, note_index
    ) = 1
),
facts AS (
    SELECT 'appended' AS kind, * FROM taken
    UNION ALL BY NAME SELECT 'file' AS kind, owner_email FROM note_files
    UNION ALL BY NAME SELECT 'stored' AS kind, owner_email FROM meeting_notes
    UNION ALL BY NAME SELECT status AS kind, owner_email FROM filed_notes
)
SELECT owner_email, if(bool_or(kind = 'bad_file'), 'refused', 'ok') AS status,
    count(*) FILTER (kind = 'file') AS files, count(*) FILTER (kind = 'bad_file') AS bad_files,
    count(*) FILTER (kind = 'appended') AS appended,
    count(*) FILTER (kind IN ('stored', 'appended')) AS notes_after,
    arg_max(source_doc, (file_id, note_index)) FILTER (kind = 'appended') AS last_source_doc
FROM facts
GROUP BY owner_email
