-- uses: current_tickets
WITH changes AS (
    SELECT unnest([created, created + to_seconds(seconds)]) AS instant, unnest([1, -1]) AS step
    FROM current_tickets
    WHERE created IS NOT NULL AND seconds IS NOT NULL
),
levels AS (
    SELECT *, (sum(step) OVER (ORDER BY instant))::BIGINT AS open_now
    FROM (FROM changes UNION ALL SELECT DISTINCT instant::DATE::TIMESTAMP, 0 FROM changes)
)
SELECT instant::DATE AS backlog_date, count(*) FILTER (step = 1) AS opened,
    count(*) FILTER (step = -1) AS closed, arg_max(open_now, instant) AS open_at_end,
    max(open_now) AS peak_open
FROM levels
GROUP BY ALL
