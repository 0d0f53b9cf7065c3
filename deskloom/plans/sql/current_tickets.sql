-- uses: typed_rows
WITH ranked AS (
    SELECT *,
        1000 * count(seconds) OVER (ORDER BY seconds) AS scaled,
        count(seconds) OVER () AS timed
    FROM typed_rows
    WHERE kind = 'ticket'
)
SELECT ticket_id, ticket_name, query_transcript, ttc, associated_company, associated_contact,
    create_date, priority, channel, ticket_owner, exported_at, seconds, created, week,
    customer_name AS customer,
    coalesce(trim(query_transcript, E' \t\r\n') <> '', false) AS has_transcript,
    CASE WHEN seconds IS NOT NULL THEN scaled // timed + CASE
        WHEN 2 * (scaled % timed) > timed THEN 1
        WHEN 2 * (scaled % timed) = timed THEN (scaled // timed) % 2
        ELSE 0
    END END AS tenths,
    tenths / 10 AS speed_percentile_score
FROM ranked
