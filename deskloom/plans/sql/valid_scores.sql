SELECT score_column, unnest(allowed) AS valid_text
FROM (VALUES
    ('product_quality_score', ['High', 'Medium', 'Low', 'Null']),
    ('sentiment_score', ['positive', 'neutral', 'negative']),
    ('client_experience_quality_score', ['High', 'Medium', 'Low'])
) AS domains(score_column, allowed)
