-- uses: dated_documents
WITH searches AS (
    SELECT DISTINCT trim(company, E' \t\r\n') AS search_text FROM contacts WHERE search_text <> ''
)
SELECT search_text, count(doc_id) OVER (PARTITION BY search_text) AS matches,
    doc_id, doc_name, modified_time
FROM searches LEFT JOIN dated_documents ON contains(doc_name, search_text)
QUALIFY row_number() OVER (PARTITION BY search_text ORDER BY modified_time DESC, doc_id) = 1
