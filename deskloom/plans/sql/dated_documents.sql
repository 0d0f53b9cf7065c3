WITH stamped AS (
    SELECT DISTINCT *, regexp_extract(
        doc_name,
        '(\d{4})/(\d\d)/(\d\d)[\s\v\x85\pZ]+(\d\d):(\d\d)(?: ([A-Za-z]+))?',
        ['y', 'm', 'd', 'hh', 'mm', 'word']
    ) AS stamp
    FROM meeting_docs
    WHERE mime_type = 'application/vnd.google-apps.document'
)
SELECT * EXCLUDE (stamp), stamp.word AS zone_word,
    CASE WHEN stamp.y > '0000' AND stamp.hh < '24' THEN try_cast(
        format('{}-{}-{} {}:{}:00', stamp.y, stamp.m, stamp.d, stamp.hh, stamp.mm) AS TIMESTAMP
    ) END AS stamp_time,
    coalesce(stamp_time, modified_time) AS meeting_time
FROM stamped
