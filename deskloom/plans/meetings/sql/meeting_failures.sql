-- uses: meeting_outcomes
SELECT doc_id, owner_email, doc_name, reason, requests
FROM meeting_outcomes
WHERE is_new AND reason IS NOT NULL
