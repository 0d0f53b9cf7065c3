-- uses: current_tickets
WITH RECURSIVE raw AS (
    SELECT associated_company AS name, 1 AS tickets,
        regexp_extract_all(associated_contact, '\(([^()]*)\)', 1)[-1] AS address
    FROM current_tickets
    UNION ALL
    SELECT company, 0, email FROM contacts
),
seen AS (
    SELECT trim(name, E' \t\r\n') AS company_name, lower(trim(address, E' \t\r\n')) AS address,
        sum(tickets) AS tickets
    FROM raw
    WHERE lower(company_name) NOT IN ('', 'nan')
    GROUP BY ALL
),
ties AS (
    SELECT company_name, 'address ' || address AS tie FROM seen WHERE contains(address, '@')
    UNION
    SELECT company_name, 'name ' || lower(company_name) FROM seen
),
links AS (
    SELECT DISTINCT a.company_name AS a, b.company_name AS b
    FROM ties AS a JOIN ties AS b USING (tie)
),
reach(a, b) AS (
    SELECT a, b FROM links
    UNION
    SELECT reach.a, links.b FROM reach JOIN links ON links.a = reach.b
)
SELECT a AS company_name, min(b) AS group_name, count(DISTINCT b) AS group_size,
    sum(tickets)::BIGINT AS group_tickets
FROM reach JOIN seen ON seen.company_name = b
GROUP BY a
