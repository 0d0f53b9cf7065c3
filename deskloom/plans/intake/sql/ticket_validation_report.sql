-- uses: current_tickets
WITH exports AS (
    SELECT ticket_id, count(DISTINCT exported_at) AS times FROM tickets GROUP BY ticket_id
)
SELECT rule_name, count(ticket_id) AS tickets,
    count(ticket_id) / (SELECT nullif(count(*), 0) FROM exports) AS share,
    min(ticket_id) AS first_ticket_id
FROM unnest([
    'blank_name', 'blank_transcript', 'blank_ttc', 'unusable_ttc', 'blank_date', 'unusable_date',
    'no_customer', 'exported_again'
]) AS rules(rule_name)
LEFT JOIN (current_tickets JOIN exports USING (ticket_id)) ON CASE rule_name
    WHEN 'blank_name' THEN coalesce(trim(ticket_name, E' \t\r\n'), '') = ''
    WHEN 'blank_transcript' THEN NOT has_transcript
    WHEN 'blank_ttc' THEN coalesce(trim(ttc, E' \t\r\n'), '') = ''
    WHEN 'unusable_ttc' THEN trim(ttc, E' \t\r\n') <> '' AND seconds IS NULL
    WHEN 'blank_date' THEN coalesce(trim(create_date, E' \t\r\n'), '') = ''
    WHEN 'unusable_date' THEN trim(create_date, E' \t\r\n') <> '' AND created IS NULL
    WHEN 'no_customer' THEN customer IS NULL
    ELSE times > 1
END
GROUP BY rule_name
