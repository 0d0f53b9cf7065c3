-- uses: typed_notes
WITH latest_notes AS (
    FROM typed_notes
    QUALIFY source_doc IS NULL
        OR note_seq = max(note_seq) OVER (PARTITION BY owner_email, source_doc)
)
SELECT owner_email, count(*) AS meetings, count(*) FILTER (n.pending) AS pending,
    count(*) FILTER (n.pending AND coalesce(draft_id, '') = '') AS pending_without_draft,
    count(DISTINCT customer) FILTER (n.pending) AS customers_waiting,
    min(note_day) FILTER (n.pending) AS oldest_pending
FROM latest_notes AS n
GROUP BY owner_email
