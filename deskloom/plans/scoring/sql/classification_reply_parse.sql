-- uses: parsed_replies
SELECT * FROM parsed_replies
