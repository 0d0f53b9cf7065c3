-- uses: current_results
WITH weeks AS (
    SELECT customer, week, count(*) AS n, sum(sentiment_value) AS points
    FROM current_results
    WHERE customer IS NOT NULL AND week IS NOT NULL AND sentiment_value IS NOT NULL
    GROUP BY ALL
),
spans AS (
    SELECT customer, w.week, w.n AS tickets,
        sum(o.points) FILTER (w.week - o.week <= 21) / sum(o.n) FILTER (w.week - o.week <= 21)
            AS recent_avg,
        sum(o.points) FILTER (w.week - o.week > 21) / sum(o.n) FILTER (w.week - o.week > 21)
            AS earlier_avg
    FROM weeks AS w JOIN weeks AS o USING (customer)
    WHERE w.week - o.week BETWEEN 0 AND 49
    GROUP BY ALL
)
SELECT *,
    CASE WHEN recent_avg >= 1.5 THEN 'Positive' WHEN recent_avg >= 0.8 THEN 'Neutral'
        ELSE 'Negative' END AS label,
    coalesce(recent_avg < 0.8 AND earlier_avg >= 0.8, false) AS turned_negative
FROM spans
