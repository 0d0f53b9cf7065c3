-- uses: current_tickets, current_results
WITH named AS (
    SELECT product_name, arg_min_null(category, line_no) AS category
    FROM products
    WHERE trim(product_name, E' \t\r\n') <> ''
    GROUP BY product_name
)
SELECT product_name, category, count(ticket_id) AS mentions,
    count(*) FILTER (product_quality_score = 'High') AS high,
    count(*) FILTER (product_quality_score = 'Medium') AS medium,
    count(*) FILTER (product_quality_score = 'Low') AS low,
    count(*) FILTER (flagged) AS feature_requests,
    low / nullif(high + medium + low, 0) AS low_share
FROM named
LEFT JOIN current_tickets ON contains(lower(query_transcript), lower(product_name))
LEFT JOIN current_results USING (ticket_id)
GROUP BY product_name, category
