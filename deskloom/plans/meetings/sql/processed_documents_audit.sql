-- uses: dated_documents
WITH in_drives AS (
    SELECT owner_email, doc_name, count(*) AS docs FROM dated_documents GROUP BY ALL
),
in_notes AS (
    SELECT owner_email, source_doc AS doc_name, count(*) AS notes, min(note_seq) AS first_note_seq
    FROM meeting_notes
    WHERE source_doc IS NOT NULL
    GROUP BY ALL
)
SELECT owner_email, doc_name, coalesce(docs, 0) AS doc_count, coalesce(notes, 0) AS note_count,
    CASE WHEN notes IS NULL THEN 'new' WHEN docs IS NULL THEN 'gone'
        WHEN notes > docs THEN 'repeated' ELSE 'noted' END AS state,
    first_note_seq
FROM in_drives FULL JOIN in_notes USING (owner_email, doc_name)
