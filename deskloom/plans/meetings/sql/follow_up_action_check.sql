-- uses: follow_up_drafts, meeting_action_items
WITH mails AS (
    SELECT doc_id, owner_email, doc_text, coalesce(body, '') AS mail,
        string_split(mail, E'\n') AS parts
    FROM follow_up_drafts JOIN dated_documents USING (doc_id)
),
actions AS (
    SELECT doc_id, action, action_no, NOT contains(lower(mail), lower(action)) AS missing,
        NOT contains(lower(left(doc_text, 6000)), lower(action)) AS unseen
    FROM meeting_action_items JOIN mails USING (doc_id)
    QUALIFY row_number() OVER (PARTITION BY doc_id, lower(action) ORDER BY action_no) = 1
),
items AS (
    SELECT doc_id, place, trim(line[3:], E' \t\r') AS item
    FROM (
        SELECT doc_id, trim(unnest(parts), E' \t\r') AS line, generate_subscripts(parts, 1) AS place
        FROM mails
    )
    WHERE left(line, 2) IN ('- ', '* ')
    QUALIFY row_number() OVER (PARTITION BY doc_id, lower(item) ORDER BY place) = 1
),
lacking AS (
    SELECT doc_id, count(*) AS total, count(*) FILTER (missing AND unseen) AS beyond,
        list(action ORDER BY action_no) FILTER (missing) AS lacks
    FROM actions
    GROUP BY doc_id
),
adding AS (
    SELECT items.doc_id, list(item ORDER BY place) AS adds
    FROM items ANTI JOIN actions
        ON actions.doc_id = items.doc_id AND contains(lower(item), lower(action))
    GROUP BY items.doc_id
)
SELECT doc_id, owner_email, coalesce(total, 0)::INT AS agreed,
    coalesce(lacks, []) AS missing_actions, coalesce(beyond, 0)::INT AS beyond_prompt,
    coalesce(adds, []) AS extra_items, lacks IS NULL AND adds IS NULL AS consistent
FROM mails LEFT JOIN lacking USING (doc_id) LEFT JOIN adding USING (doc_id)
