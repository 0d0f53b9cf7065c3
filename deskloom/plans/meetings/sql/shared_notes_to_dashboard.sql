-- uses: meeting_outcomes, filed_notes
WITH made AS (
    SELECT owner_email, doc_name AS source_doc, note_date, participant, company, summary,
        false AS follow_up_done, '9100001' AS portal_id, 'draft' AS draft_id, is_new, reason,
        row_number() OVER (PARTITION BY owner_email ORDER BY modified_time DESC, doc_id) AS turn
    FROM meeting_outcomes
),
refreshed AS (
    SELECT 0 AS stage, note_seq AS turn, * FROM meeting_notes
    UNION ALL BY NAME
    SELECT 1 AS stage, * FROM made WHERE turn <= 20 AND is_new AND reason IS NULL
),
offered AS (
    SELECT 2 AS stage, row_number() OVER (ORDER BY file_id, note_index) AS turn, owner_email,
        note['source_doc'] ->> '$' AS source_doc, note['date'] ->> '$' AS note_date,
        note['participant'] ->> '$' AS participant, note['company'] ->> '$' AS company,
        note['summary'] ->> '$' AS summary, note['portal_id'] ->> '$' AS portal_id,
        note['draft_id'] ->> '$' AS draft_id,
        note['follow_up_done']::VARCHAR = 'true' AS follow_up_done
    FROM filed_notes
    WHERE json_type(note['source_doc']) = 'VARCHAR'
        AND owner_email NOT IN (SELECT owner_email FROM filed_notes WHERE status = 'bad_file')
),
imported AS (
    FROM refreshed
    UNION ALL BY NAME
    (FROM offered ANTI JOIN refreshed USING (owner_email, source_doc)
     QUALIFY row_number() OVER (PARTITION BY owner_email, source_doc ORDER BY turn) = 1)
),
filled AS (
    FROM imported
    UNION ALL BY NAME
    SELECT 3 AS stage, * FROM made ANTI JOIN imported USING (owner_email, source_doc)
    WHERE reason IS NULL
)
SELECT owner_email,
    row_number() OVER (PARTITION BY owner_email ORDER BY stage DESC, turn DESC) AS place,
    ['stored', 'refresh', 'import', 'backfill'][stage + 1] AS origin,
    source_doc,
    coalesce(note_date, '—') AS note_date,
    coalesce(participant, '—') AS participant,
    coalesce(company, '—') AS company,
    coalesce(nullif(left(summary, 120), ''), '—') AS summary,
    if(
        follow_up_done OR stage < 2 AND regexp_full_match(note_date, '\d{4}-\d\d-\d\d')
            AND note_date >= '0001' AND try_cast(note_date AS DATE) < DATE '2026-01-01',
        'Done', 'Pending'
    ) AS follow_up,
    'https://crm.example/contacts/' || nullif(portal_id, '') || '/objects/0-48/views/all/list'
        AS call_link,
    CASE WHEN draft_id <> '' THEN 'https://mail.example/#drafts' END AS draft_link
FROM filled
