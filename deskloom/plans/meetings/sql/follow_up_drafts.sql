-- uses: meeting_outcomes
SELECT doc_id,
    CASE WHEN len(participant_emails) > 0 THEN array_to_string(participant_emails, ', ') END
        AS recipients,
    CASE WHEN map_contains(fields, 'subject') THEN fields['subject']
        ELSE 'Follow-up: Meeting with ' || participant END AS subject,
    if(map_contains(fields, 'body'), fields['body'], '') AS body
FROM meeting_outcomes
WHERE reason IS NULL
