-- uses: dated_documents, flat_events
WITH zoned AS (
    SELECT doc_id, owner_email, coalesce(stamp_time - to_hours(
        CASE zone_word WHEN 'BST' THEN 1 WHEN 'CET' THEN 1 WHEN 'CEST' THEN 2 WHEN 'EST' THEN -5
        ELSE 0 END
    ), modified_time) AS utc_time
    FROM dated_documents
)
SELECT doc_id, utc_time, event_id, (epoch_us(start_time) - epoch_us(utc_time)) / 1e6 AS gap_seconds
FROM zoned AS d
LEFT JOIN flat_events AS e
    ON e.owner_email = d.owner_email
    AND end_time > utc_time - INTERVAL 120 MINUTE
    AND start_time < utc_time + INTERVAL 120 MINUTE
QUALIFY row_number() OVER (
    PARTITION BY doc_id ORDER BY has_video DESC, abs(gap_seconds), start_time, event_id
) = 1
