-- uses: event_choices
SELECT doc_id, owner_email, meeting_time, event_id FROM event_choices
