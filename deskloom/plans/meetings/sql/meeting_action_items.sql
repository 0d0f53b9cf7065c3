-- uses: event_choices
WITH lines AS (
    SELECT doc_id, trim(unnest(parts), E' \t\r') AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(doc_text, E'\n') AS parts FROM dated_documents)
),
headed AS (
    SELECT *, trim(line[2:], E' \t\r') AS action,
        last_value(CASE WHEN line <> '' AND line NOT LIKE '*%' THEN lower(line) END IGNORE NULLS)
            OVER (PARTITION BY doc_id ORDER BY place) AS heading
    FROM lines
),
actions AS (
    SELECT doc_id, (row_number() OVER (PARTITION BY doc_id ORDER BY place))::INT AS action_no,
        action,
        CASE
            WHEN starts_with(action, 'Both sides') THEN 'Both sides'
            WHEN contains(action, ' will ') THEN trim(split_part(action, ' will ', 1), E' \t\r')
        END AS owed_by
    FROM headed
    WHERE heading = 'next steps' AND line LIKE '*%' AND action <> ''
),
addresses AS (
    SELECT event_id,
        lower(regexp_extract(coalesce(a.display_name, split_part(a.email, '@', 1)), '\pL+'))
            AS first_name,
        min(lower(a.email)) AS owed_by_email
    FROM (SELECT event_id, unnest(attendees) AS a FROM calendar_events)
    WHERE a.email <> ''
    GROUP BY ALL
    HAVING count(DISTINCT lower(a.email)) = 1
)
SELECT doc_id, action_no, owner_email, meeting_time, action, owed_by, owed_by_email
FROM actions JOIN event_choices AS chosen USING (doc_id)
LEFT JOIN addresses ON addresses.event_id = chosen.event_id AND first_name = lower(owed_by)
