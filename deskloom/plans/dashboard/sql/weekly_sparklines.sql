-- uses: weekly_cards
SELECT week, (row_number() OVER (ORDER BY week))::INT AS place, * EXCLUDE (week) FROM weekly_cards
