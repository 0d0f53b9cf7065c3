-- uses: dated_documents, flat_events
WITH pairs AS (
    SELECT doc_id, event_id, has_video,
        row_number() OVER (PARTITION BY doc_id ORDER BY start_time, event_id) AS place,
        count(*) OVER (PARTITION BY doc_id) AS candidates
    FROM dated_documents JOIN flat_events USING (owner_email)
    WHERE end_time > meeting_time - INTERVAL 120 MINUTE
        AND start_time < meeting_time + INTERVAL 120 MINUTE
),
chosen AS (
    SELECT * EXCLUDE (place) FROM pairs WHERE place <= 10
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY has_video DESC, place) = 1
)
SELECT * FROM dated_documents LEFT JOIN chosen USING (doc_id)
