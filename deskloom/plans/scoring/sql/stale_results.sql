-- uses: current_tickets, current_results
SELECT ticket_id, if(exported_at IS NULL, 'orphan', 'changed') AS state,
    list_filter([
        if(r.ticket_name IS DISTINCT FROM t.ticket_name, 'ticket_name', ''),
        if(r.ttc IS DISTINCT FROM t.ttc, 'ttc', ''),
        if(r.associated_company IS DISTINCT FROM t.associated_company, 'associated_company', ''),
        if(r.associated_contact IS DISTINCT FROM t.associated_contact, 'associated_contact', ''),
        if(r.create_date IS DISTINCT FROM t.create_date, 'create_date', ''),
        if(r.priority IS DISTINCT FROM t.priority, 'priority', ''),
        if(r.channel IS DISTINCT FROM t.channel, 'channel', ''),
        if(r.ticket_owner IS DISTINCT FROM t.ticket_owner, 'ticket_owner', '')
    ], lambda name: name <> '' AND exported_at IS NOT NULL) AS changed_columns,
    saved_at, exported_at
FROM current_results AS r LEFT JOIN current_tickets AS t USING (ticket_id)
WHERE classified AND (exported_at IS NULL OR len(changed_columns) > 0)
