-- uses: weekly_cards
SELECT * FROM weekly_cards
