-- uses: event_choices, guest_contacts
SELECT event_id, owner_email, start_time, count(DISTINCT contact_id)::INT AS known_contacts,
    arg_min(company, guest_place) AS company
FROM flat_events JOIN guest_contacts USING (event_id) ANTI JOIN event_choices USING (event_id)
WHERE has_video AND contact_id IS NOT NULL
GROUP BY ALL
