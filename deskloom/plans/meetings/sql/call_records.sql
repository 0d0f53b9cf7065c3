-- uses: meeting_outcomes
SELECT doc_id, '1785542400000' AS call_timestamp, doc_name AS call_title, doc_text AS call_body,
    'INBOUND' AS call_direction, 'COMPLETED' AS call_status, contact_ids
FROM meeting_outcomes
WHERE doc_text IS NOT NULL
