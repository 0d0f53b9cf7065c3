-- uses: current_tickets, current_results
WITH written AS (
    SELECT ticket_id, r.ticket_name, query_transcript, r.ttc, r.associated_company,
        r.associated_contact, r.create_date, speed_percentile_score, feature_request_flag,
        feature_request_description, product_quality_score, product_quality_reason,
        sentiment_score, client_experience_quality_score, client_experience_quality_reason
    FROM current_results AS r LEFT JOIN current_tickets USING (ticket_id)
)
SELECT CASE WHEN COLUMNS(*)::VARCHAR NOT IN (
    '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
    '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
) THEN COLUMNS(*) END
FROM written
