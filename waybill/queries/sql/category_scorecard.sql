-- uses: distinct_orders
WITH lines AS (
    SELECT o.*, price,
           coalesce((SELECT min(product_category_name_english)
                     FROM raw_products p JOIN raw_translations USING (product_category_name)
                     WHERE p.product_id = i.product_id), 'unknown') AS product_category,
           (SELECT avg(review_score) FROM raw_reviews r
            WHERE r.order_id = o.order_id AND review_score BETWEEN 1 AND 5) AS score
    FROM distinct_orders o JOIN raw_items i USING (order_id)
)
SELECT product_category, count(*) AS line_count, coalesce(sum(price), 0)::DECIMAL(18, 2) AS revenue,
       count(DISTINCT order_id) AS order_count,
       count(DISTINCT order_id) FILTER (delivery IS NOT NULL) AS delivered_orders,
       count(DISTINCT order_id) FILTER (is_late) AS late_orders,
       avg(score) FILTER (line = 1) AS avg_review_score
FROM (SELECT *, row_number() OVER (PARTITION BY product_category, order_id) AS line FROM lines)
GROUP BY ALL
