-- uses: event_choices, guest_contacts
SELECT doc_id, guest_place::INT AS guest_place, email, contact_id, firstname, lastname, company,
    194 AS association_type
FROM event_choices JOIN guest_contacts USING (event_id)
WHERE doc_text IS NOT NULL AND contact_id IS NOT NULL
