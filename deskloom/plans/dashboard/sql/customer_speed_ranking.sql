-- uses: current_tickets, current_results
WITH ranked AS (
    SELECT r.customer, count(*) AS tickets, sum(tenths) / count(*) AS mean_tenths,
        sum(tenths) / (10 * count(*)) AS avg_percentile,
        row_number() OVER (ORDER BY avg_percentile, r.customer) AS from_top,
        row_number() OVER (ORDER BY avg_percentile DESC, r.customer DESC) AS from_bottom
    FROM current_results AS r JOIN current_tickets USING (ticket_id)
    WHERE r.customer IS NOT NULL AND tenths IS NOT NULL
    GROUP BY r.customer
)
SELECT if(from_top <= 3, 'top', 'bottom') AS tier,
    if(from_top <= 3, from_top, from_bottom)::INT AS place,
    customer, tickets, avg_percentile, round_even(mean_tenths, 0) / 10 AS avg_display,
    CASE WHEN avg_percentile < 33 THEN 'Fast' WHEN avg_percentile < 66 THEN 'Average' ELSE 'Slow'
    END AS label
FROM ranked
WHERE least(from_top, from_bottom) <= 3
