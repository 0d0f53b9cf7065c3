-- uses: current_tickets, current_results
WITH mentions AS (
    SELECT product_name, t.created::DATE AS day, t.customer, product_quality_score
    FROM (SELECT DISTINCT product_name FROM products WHERE trim(product_name, E' \t\r\n') <> '')
    JOIN current_tickets AS t ON contains(lower(query_transcript), lower(product_name))
    LEFT JOIN current_results USING (ticket_id)
    WHERE t.created IS NOT NULL
),
days AS (
    SELECT product_name, day, count(*) AS on_day FROM mentions GROUP BY ALL
),
surges AS (
    SELECT *, day - (row_number() OVER (PARTITION BY product_name ORDER BY day))::INT AS run
    FROM (
        SELECT *, (
            SELECT coalesce(sum(on_day), 0) / 28 FROM days AS earlier
            WHERE earlier.product_name = days.product_name
                AND days.day - earlier.day BETWEEN 1 AND 28
        ) AS usual
        FROM days
    )
    WHERE on_day >= greatest(5, 4 * usual)
        AND day - (SELECT min(created)::DATE FROM current_tickets) >= 28
)
SELECT product_name, min(day) AS first_date, max(day) AS last_date,
    arg_min(usual, day) AS baseline, count(*) AS tickets, count(DISTINCT customer) AS customers,
    count(*) FILTER (product_quality_score = 'Low') AS low_quality
FROM surges JOIN mentions USING (product_name, day)
GROUP BY product_name, run
