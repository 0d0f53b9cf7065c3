-- uses: dated_documents
SELECT owner_email,
    (row_number() OVER (PARTITION BY owner_email ORDER BY modified_time DESC, doc_id))::INT
        AS place,
    doc_id, doc_name, strftime(modified_time, '%Y-%m-%d') AS modified_date
FROM dated_documents
QUALIFY place <= 10
