-- uses: meeting_outcomes
WITH newest AS (
    FROM meeting_outcomes
    QUALIFY row_number() OVER (PARTITION BY owner_email ORDER BY modified_time DESC, doc_id) <= 20
)
SELECT 'stored' AS origin, note_seq::VARCHAR AS note_ref, owner_email, note_date, participant,
    participant_emails, company, summary, follow_up_done, source_doc
FROM meeting_notes
UNION ALL
SELECT 'added', doc_id, owner_email, note_date, participant, participant_emails, company, summary,
    false, doc_name
FROM newest
WHERE is_new AND reason IS NULL
