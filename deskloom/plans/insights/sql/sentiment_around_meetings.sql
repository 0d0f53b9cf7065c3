-- uses: current_results, typed_notes
WITH meetings AS (
    SELECT customer, note_day AS meeting_day, count(*) AS notes
    FROM typed_notes
    WHERE customer IS NOT NULL AND note_day IS NOT NULL
    GROUP BY ALL
),
pairs AS (
    SELECT meetings.*, sentiment_value, created::DATE - meeting_day AS distance
    FROM meetings LEFT JOIN current_results USING (customer)
)
SELECT customer, meeting_day, notes,
    count(sentiment_value) FILTER (distance BETWEEN -28 AND -1) AS tickets_before,
    avg(sentiment_value) FILTER (distance BETWEEN -28 AND -1) AS avg_before,
    count(sentiment_value) FILTER (distance BETWEEN 1 AND 28) AS tickets_after,
    avg(sentiment_value) FILTER (distance BETWEEN 1 AND 28) AS avg_after
FROM pairs
GROUP BY ALL
