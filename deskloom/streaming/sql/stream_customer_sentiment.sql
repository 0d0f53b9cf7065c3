-- uses: customer_sentiments
SELECT * FROM customer_sentiments
