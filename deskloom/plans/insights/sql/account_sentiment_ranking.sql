-- uses: current_results, customer_identity_groups
WITH known_addresses AS (
    SELECT lower(trim(email, E' \t\r\n')) AS address, any_value(group_name) AS by_address
    FROM (
        SELECT company, email FROM contacts
        UNION ALL
        SELECT associated_company, regexp_extract_all(associated_contact, '\(([^()]*)\)', 1)[-1]
        FROM current_tickets
    ) JOIN customer_identity_groups ON company_name = trim(company, E' \t\r\n')
    WHERE contains(email, '@')
    GROUP BY ALL
),
known_names AS (
    SELECT DISTINCT lower(company_name) AS name, group_name AS by_name FROM customer_identity_groups
),
rated AS (
    SELECT customer, sentiment_value,
        coalesce(lower(trim(associated_company, E' \t\r\n')), '') AS name,
        CASE WHEN name IN ('', 'nan') THEN lower(trim(
            regexp_extract_all(associated_contact, '\(([^()]*)\)', 1)[-1], E' \t\r\n'
        )) END AS address
    FROM current_results
    WHERE customer IS NOT NULL AND sentiment_value IS NOT NULL
),
accounts AS (
    SELECT coalesce(by_name, by_address, customer) AS account,
        count(DISTINCT customer) AS spellings, count(*) AS tickets,
        count(*) FILTER (sentiment_value = 2) AS positive,
        count(*) FILTER (sentiment_value = 1) AS neutral,
        count(*) FILTER (sentiment_value = 0) AS negative
    FROM rated LEFT JOIN known_names USING (name) LEFT JOIN known_addresses USING (address)
    GROUP BY account
    HAVING count(*) >= 3
),
ranked AS (
    SELECT *, (2 * positive + neutral) / tickets AS avg_sentiment,
        row_number() OVER (ORDER BY avg_sentiment DESC, account) AS from_top,
        row_number() OVER (ORDER BY avg_sentiment, account DESC) AS from_bottom
    FROM accounts
)
SELECT if(from_top <= 3, 'top', 'bottom') AS tier,
    if(from_top <= 3, from_top, from_bottom)::INT AS place,
    account, spellings, tickets, positive, neutral, negative, avg_sentiment,
    round_even(100 * (2 * positive + neutral) / tickets, 0) / 100 AS avg_display,
    CASE
        WHEN avg_sentiment >= 1.5 THEN 'Positive'
        WHEN avg_sentiment >= 0.8 THEN 'Neutral'
        ELSE 'Negative'
    END AS label
FROM ranked
WHERE least(from_top, from_bottom) <= 3
