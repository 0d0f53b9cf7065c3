-- uses: meeting_outcomes
WITH runs AS (
    SELECT DISTINCT owner_email, unnest(['latest', 'named']) AS run_mode FROM meeting_docs
),
picks AS (
    SELECT runs.*, doc_id, is_new, reason
    FROM runs
    LEFT JOIN meeting_outcomes AS m
        ON m.owner_email = runs.owner_email
        AND (run_mode = 'latest' OR contains(doc_name, 'Renewal'))
    QUALIFY row_number() OVER (
        PARTITION BY runs.owner_email, run_mode ORDER BY modified_time DESC, doc_id
    ) = 1
)
SELECT p.owner_email, run_mode,
    CASE WHEN doc_id IS NULL THEN 'not_found' WHEN p.reason IS NULL THEN 'saved' ELSE 'failed' END
        AS status,
    doc_id, p.is_new, note_date, participant, participant_emails, company, summary
FROM picks AS p LEFT JOIN (FROM meeting_outcomes WHERE reason IS NULL) USING (doc_id)
