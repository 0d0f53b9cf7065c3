-- uses: event_choices
SELECT doc_id, meeting_time, if(stamp_time IS NULL, 'modified', 'name') AS time_source,
    coalesce(candidates, 0) AS candidates, event_id, has_video
FROM event_choices
