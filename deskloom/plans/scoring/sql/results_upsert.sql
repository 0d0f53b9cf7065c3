WITH saves AS (
    SELECT ticket_id, saved_at, date_trunc('month', saved_at)::DATE AS saved_month,
        coalesce(trim(client_experience_quality_score, E' \t\r\n') <> '', false) AS classified
    FROM ticket_results
),
states AS (
    SELECT batch_month, ticket_id, min(saved_month) AS first_month, max(saved_month) AS last_month,
        arg_max(classified, saved_at) AS is_classified
    FROM (SELECT DISTINCT saved_month AS batch_month FROM saves)
    JOIN saves ON saved_month <= batch_month
    GROUP BY ALL
)
SELECT batch_month, count(*) FILTER (first_month = batch_month) AS inserted,
    count(*) FILTER (first_month < batch_month AND last_month = batch_month) AS replaced,
    count(*) AS table_rows, count(*) FILTER (is_classified) AS classified_rows
FROM states
GROUP BY batch_month
