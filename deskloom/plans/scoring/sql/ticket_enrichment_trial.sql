-- uses: ticket_enrichment_full, current_results
WITH queue AS (
    SELECT ticket_id, (row_number() OVER (ORDER BY exported_at, ticket_id))::INT AS run_order
    FROM current_tickets LEFT JOIN current_results USING (ticket_id)
    WHERE classified IS NOT TRUE
)
SELECT * EXCLUDE (ticket_name)
FROM queue JOIN ticket_enrichment_full USING (ticket_id)
WHERE run_order <= 50
