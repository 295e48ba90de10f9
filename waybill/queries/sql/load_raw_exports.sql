-- uses: valid_times
WITH table_rows AS (
    SELECT 'raw_orders' AS table_name, to_json(t) AS cells FROM raw_orders t
    UNION ALL SELECT 'raw_items', to_json(t) FROM raw_items t
    UNION ALL SELECT 'raw_payments', to_json(t) FROM raw_payments t
    UNION ALL SELECT 'raw_reviews', to_json(t) FROM raw_reviews t
    UNION ALL SELECT 'raw_customers', to_json(t) FROM raw_customers t
    UNION ALL SELECT 'raw_sellers', to_json(t) FROM raw_sellers t
    UNION ALL SELECT 'raw_products', to_json(t) FROM raw_products t
    UNION ALL SELECT 'raw_translations', to_json(t) FROM raw_translations t
), table_columns AS (
    SELECT 'raw_orders' AS table_name, column_name, column_type FROM (DESCRIBE raw_orders)
    UNION ALL SELECT 'raw_items', column_name, column_type FROM (DESCRIBE raw_items)
    UNION ALL SELECT 'raw_payments', column_name, column_type FROM (DESCRIBE raw_payments)
    UNION ALL SELECT 'raw_reviews', column_name, column_type FROM (DESCRIBE raw_reviews)
    UNION ALL SELECT 'raw_customers', column_name, column_type FROM (DESCRIBE raw_customers)
    UNION ALL SELECT 'raw_sellers', column_name, column_type FROM (DESCRIBE raw_sellers)
    UNION ALL SELECT 'raw_products', column_name, column_type FROM (DESCRIBE raw_products)
    UNION ALL SELECT 'raw_translations', column_name, column_type FROM (DESCRIBE raw_translations)
), loaded AS (
    SELECT table_name, column_name, cells,
           regexp_matches(column_name, '_(timestamp|at|date)$') AS is_time,
           column_type = 'VARCHAR' AND NOT is_time AS is_text,
           if(is_time, text, nullif(cells ->> column_name, '')) AS cell
    FROM table_columns
    LEFT JOIN table_rows USING (table_name)
    LEFT JOIN valid_times ON text = (cells ->> column_name)
)
SELECT table_name, column_name, count(cells) AS row_count, count(cells) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count, if(is_text, coalesce(sum(length(cell)), 0), NULL)::BIGINT AS total_chars
FROM loaded
GROUP BY table_name, column_name, is_text
