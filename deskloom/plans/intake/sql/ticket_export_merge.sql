-- uses: current_tickets, export_records
WITH incoming AS (
    SELECT ticket_id, received_at, struct_pack(
        ticket_name, query_transcript, ttc, associated_company, associated_contact, create_date
    ) AS fresh
    FROM export_records JOIN export_files USING (file_id)
    WHERE status = 'ok'
    QUALIFY row_number() OVER (
        PARTITION BY ticket_id ORDER BY received_at DESC, file_id DESC, row_index DESC
    ) = 1
),
held AS (
    SELECT ticket_id, exported_at, struct_pack(
        ticket_name, query_transcript, ttc, associated_company, associated_contact, create_date
    ) AS known
    FROM current_tickets
),
decided AS (
    SELECT *, CASE
        WHEN exported_at IS NULL THEN 'inserted'
        WHEN received_at > exported_at AND fresh IS DISTINCT FROM known THEN 'updated'
        ELSE 'kept'
    END AS action
    FROM held FULL JOIN incoming USING (ticket_id)
)
SELECT ticket_id, action, unnest(if(action = 'kept', known, fresh)),
    if(action = 'kept', exported_at, received_at) AS as_of
FROM decided
