-- uses: meeting_action_items, typed_notes
WITH latest_notes AS (
    SELECT owner_email, source_doc AS doc_name, pending
    FROM typed_notes
    QUALIFY note_seq = max(note_seq) OVER (PARTITION BY owner_email, source_doc)
),
waiting AS (
    SELECT doc_id FROM dated_documents JOIN latest_notes USING (owner_email, doc_name) WHERE pending
),
aged AS (
    SELECT *,
        ((SELECT max(modified_time)::DATE FROM dated_documents) - meeting_time::DATE - 14)::INT
            AS days_overdue
    FROM meeting_action_items SEMI JOIN waiting USING (doc_id)
)
FROM aged WHERE days_overdue > 0
