-- The latest row of each ticket and of each result, with the values read from their texts.
WITH latest AS (
    (SELECT 'ticket' AS kind, * FROM tickets
     QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY exported_at DESC) = 1)
    UNION ALL BY NAME
    (SELECT 'result' AS kind, * FROM ticket_results
     QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY saved_at DESC) = 1)
),
cut AS (
    SELECT *,
        list_transform(string_split(ttc, ':'), lambda p: trim(p, E' \t\r\n')) AS pieces,
        regexp_extract(
            trim(create_date, E' \t\r\n'),
            '^(?:(\d\d?)/(\d\d?)/(\d{4})|(\d{4})-(\d\d)-(\d\d))'
                || '(?: ([01]\d|2[0-3]):([0-5]\d)(?::([0-5]\d))?)?$',
            ['d1', 'm1', 'y1', 'y2', 'm2', 'd2', 'hh', 'mm', 'ss']
        ) AS part,
        trim(associated_company, E' \t\r\n') AS company_text,
        trim(associated_contact, E' \t\r\n') AS contact_text
    FROM latest
),
summed AS (
    SELECT *,
        CASE WHEN regexp_full_match(
            array_to_string(pieces, ':'), '[+-]?\d{1,9}(:[+-]?\d{1,9}){1,2}'
        ) THEN coalesce(try_cast(pieces[-3] AS BIGINT), 0) * 3600
            + try_cast(pieces[-2] AS BIGINT) * 60 + try_cast(pieces[-1] AS BIGINT)
        END AS total,
        try_cast(
            nullif(part.y1 || part.y2, '0000') || '-' || part.m1 || part.m2
                || '-' || part.d1 || part.d2 AS DATE
        ) + to_seconds(
            ('0' || part.hh)::INT * 3600 + ('0' || part.mm)::INT * 60 + ('0' || part.ss)::INT
        ) AS created
    FROM cut
)
SELECT * EXCLUDE (pieces, part, total, company_text, contact_text),
    CASE WHEN total > 0 THEN total END AS seconds,
    date_trunc('week', created)::DATE AS week,
    CASE
        WHEN lower(company_text) NOT IN ('', 'nan') THEN company_text
        WHEN lower(contact_text) NOT IN ('', 'nan')
            THEN trim(split_part(contact_text, '(', 1), E' \t\r\n')
    END AS customer_name
FROM summed
