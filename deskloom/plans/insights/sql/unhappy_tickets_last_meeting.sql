-- uses: current_results, typed_notes
SELECT ticket_id, r.customer, created, note_seq, owner_email,
    (created::DATE - note_day)::INT AS days_since, pending AS follow_up_pending
FROM current_results AS r
LEFT JOIN typed_notes AS n ON n.customer = r.customer AND note_day <= created::DATE
WHERE r.customer IS NOT NULL AND created IS NOT NULL
    AND (sentiment_score = 'negative' OR client_experience_quality_score = 'Low')
QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY note_day DESC, note_seq DESC) = 1
