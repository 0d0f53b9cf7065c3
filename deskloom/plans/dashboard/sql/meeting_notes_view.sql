SELECT note_seq, owner_email,
    row_number() OVER (PARTITION BY owner_email ORDER BY note_seq DESC) AS place,
    coalesce(note_date, '—') AS note_date,
    coalesce(participant, '—') AS participant,
    coalesce(company, '—') AS company,
    coalesce(nullif(left(summary, 120), ''), '—') AS summary,
    if(follow_up_done, 'Done', 'Pending') AS follow_up,
    'https://crm.example/contacts/' || nullif(portal_id, '') || '/objects/0-48/views/all/list'
        AS call_link,
    CASE WHEN draft_id <> '' THEN 'https://mail.example/#drafts' END AS draft_link
FROM meeting_notes
