SELECT *,
    nullif(trim(company, E' \t\r\n'), '') AS customer,
    CASE WHEN regexp_full_match(note_date, '\d{4}-\d\d-\d\d') AND note_date >= '0001'
        THEN try_cast(note_date AS DATE)
    END AS note_day,
    follow_up_done IS NOT TRUE AS pending
FROM meeting_notes
