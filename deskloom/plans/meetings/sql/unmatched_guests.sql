-- uses: event_choices, guest_contacts
SELECT lower(email) AS email, count(DISTINCT doc_id) AS meetings,
    count(DISTINCT owner_email) AS owners, min(meeting_time) AS first_meeting,
    max(meeting_time) AS last_meeting
FROM event_choices JOIN guest_contacts USING (event_id)
WHERE doc_text IS NOT NULL AND contact_id IS NULL
GROUP BY ALL
