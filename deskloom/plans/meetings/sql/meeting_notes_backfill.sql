-- uses: meeting_outcomes
SELECT doc_id, owner_email, note_date, participant, participant_emails, company, summary,
    false AS follow_up_done, doc_name AS source_doc,
    'call-' || doc_id AS call_id, 'draft-' || doc_id AS draft_id
FROM meeting_outcomes
WHERE is_new AND reason IS NULL
