-- uses: customer_sentiments
WITH ranked AS (
    SELECT *, row_number() OVER (ORDER BY avg_sentiment DESC, customer) AS from_top,
        row_number() OVER (ORDER BY avg_sentiment, customer DESC) AS from_bottom
    FROM customer_sentiments
)
SELECT if(from_top <= 3, 'top', 'bottom') AS tier,
    if(from_top <= 3, from_top, from_bottom)::INT AS place,
    customer, tickets, positive, neutral, negative, avg_sentiment,
    round_even(100 * (2 * positive + neutral) / tickets, 0) / 100 AS avg_display, label
FROM ranked
WHERE least(from_top, from_bottom) <= 3
