-- uses: event_choices, guest_contacts, reply_objects
-- What processing would give for each document; `reason` is null unless it fails.
WITH known AS (
    SELECT event_id, list(contact_id ORDER BY guest_place) AS contact_ids,
        arg_min(company, guest_place) AS company
    FROM guest_contacts
    WHERE contact_id IS NOT NULL
    GROUP BY event_id
),
answers AS (
    SELECT doc_id, attempt, parses, fields
    FROM followup_replies JOIN reply_objects ON raw = coalesce(reply_text, '')
    WHERE outcome = 'ok' AND attempt BETWEEN 1 AND 3
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY attempt) = 1
)
SELECT doc_id, d.owner_email, doc_name, doc_text, modified_time, fields,
    strftime(meeting_time, '%Y-%m-%d') AS note_date,
    coalesce(participant, 'Unknown') AS participant,
    coalesce(guest_emails, []) AS participant_emails,
    coalesce(company, '') AS company,
    coalesce(contact_ids, []) AS contact_ids,
    replace(left(trim(doc_text, E' \t\r\n'), 200), E'\n', ' ') AS summary,
    NOT EXISTS (
        FROM meeting_notes AS n WHERE n.owner_email = d.owner_email AND n.source_doc = d.doc_name
    ) AS is_new,
    CASE
        WHEN doc_text IS NULL THEN 'NO_TEXT'
        WHEN attempt IS NULL THEN 'API_ERROR'
        WHEN NOT parses THEN 'PARSE_ERROR'
    END AS reason,
    if(doc_text IS NULL, 0, coalesce(attempt, 3)) AS requests
FROM event_choices AS d
LEFT JOIN flat_events USING (event_id)
LEFT JOIN known USING (event_id)
LEFT JOIN answers USING (doc_id)
