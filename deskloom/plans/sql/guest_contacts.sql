-- uses: flat_events
WITH guests AS (
    SELECT event_id, unnest(guest_emails) AS email,
        generate_subscripts(guest_emails, 1) AS guest_place
    FROM flat_events
)
SELECT event_id, guest_place, guests.email, contact_id, coalesce(firstname, '') AS firstname,
    coalesce(lastname, '') AS lastname, coalesce(company, '') AS company
FROM guests LEFT JOIN contacts ON lower(contacts.email) = nullif(lower(guests.email), '')
QUALIFY row_number() OVER (PARTITION BY event_id, guest_place ORDER BY contact_id) = 1
