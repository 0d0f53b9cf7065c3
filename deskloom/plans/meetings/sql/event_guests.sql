-- uses: flat_events
SELECT event_id, guest_emails, guest_names, participant, has_video FROM flat_events
