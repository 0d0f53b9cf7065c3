-- uses: current_results
WITH months AS (
    SELECT date_trunc('month', created)::DATE AS month_start, customer, count(*) AS tickets,
        sum(sentiment_value) / count(*) AS avg_sentiment
    FROM current_results
    WHERE customer IS NOT NULL AND created IS NOT NULL AND sentiment_value IS NOT NULL
    GROUP BY ALL
),
standings AS (
    SELECT *, count(*) OVER (PARTITION BY month_start) AS customers,
        row_number() OVER (PARTITION BY month_start ORDER BY avg_sentiment DESC, customer) AS place
    FROM months
)
SELECT s.month_start, s.customer, if(s.place <= 3, 'top', 'bottom') AS tier,
    s.place AS overall_place, s.tickets, s.avg_sentiment,
    p.place AS previous_place, p.avg_sentiment AS previous_avg
FROM standings AS s
LEFT JOIN standings AS p
    ON p.customer = s.customer AND p.month_start + INTERVAL 1 MONTH = s.month_start
WHERE s.place <= 3 OR s.place > s.customers - 3
