WITH unique_events AS (
    SELECT DISTINCT *, coalesce(
        list_filter(attendees, lambda a: a IS NOT NULL AND a.is_self IS NOT TRUE), []
    ) AS guests
    FROM calendar_events
)
SELECT event_id, owner_email, start_time, end_time,
    list_transform(guests, lambda g: coalesce(g.email, '')) AS guest_emails,
    list_transform(guests, lambda g: coalesce(g.display_name, split_part(g.email, '@', 1), ''))
        AS guest_names,
    if(len(guests) = 0, 'Unknown', array_to_string(guest_names, ', ')) AS participant,
    coalesce(len(list_filter(entry_points, lambda p: p.entry_point_type = 'video')) > 0, false)
        AS has_video
FROM unique_events
