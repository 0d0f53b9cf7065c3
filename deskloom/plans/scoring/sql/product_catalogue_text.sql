SELECT count(*) AS product_count, coalesce(string_agg(
    '  - ' || product_name || ' (' || coalesce(category, 'nan') || ')', E'\n' ORDER BY line_no
), '') AS catalogue
FROM products
WHERE product_name IS NOT NULL
