-- Files are cut into fields with their terminators; a file is whole if the pieces add up to it.
WITH texts AS (
    SELECT file_id, regexp_replace(coalesce(file_text, ''), '^\x{FEFF}', '') || E'\r\n' AS text,
        regexp_extract_all(text, '(?:"(?:[^"]|"")*"|(?:[^",\n][^,\n]*?)??)(?:,|\r?\n)') AS pieces
    FROM export_files
),
fields AS (
    SELECT file_id, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place
    FROM texts
    WHERE array_to_string(pieces, '') = text
),
lined AS (
    SELECT file_id, place, regexp_replace(piece, '(,|\r?\n)$', '') AS field,
        count(*) FILTER (piece LIKE E'%\n') OVER (
            PARTITION BY file_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS line
    FROM fields
),
records AS (
    SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line) - 2 AS row_index,
        list(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field) ORDER BY place) AS cells
    FROM lined
    GROUP BY file_id, line
    HAVING list(field) <> ['']
),
headers AS (
    SELECT file_id, len(cells) AS width, list_transform(
        ['Ticket ID', 'Ticket name', 'query_transcript', 'TTC_generated', 'Associated Company',
         'Associated Contact', 'generated create date'],
        lambda name: list_position(cells, name)
    ) AS places
    FROM records
    WHERE row_index = -1 AND list_count(places) = 7
),
sorted_out AS (
    SELECT file_id, row_index,
        CASE
            WHEN len(cells) <> width THEN 'bad_width'
            WHEN regexp_full_match(cells[places[1]], '\d{1,18}') THEN 'ok'
            ELSE 'bad_id'
        END AS status,
        list_transform(places, lambda place: CASE WHEN status = 'ok' AND cells[place] NOT IN (
            '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
            '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
        ) THEN cells[place] END) AS ticket
    FROM records JOIN headers USING (file_id)
    WHERE row_index >= 0
    UNION ALL
    SELECT file_id, -1, 'bad_file', NULL FROM export_files ANTI JOIN headers USING (file_id)
)
SELECT file_id, row_index, status, ticket[1]::BIGINT AS ticket_id, ticket[2] AS ticket_name,
    ticket[3] AS query_transcript, ticket[4] AS ttc, ticket[5] AS associated_company,
    ticket[6] AS associated_contact, ticket[7] AS create_date
FROM sorted_out
