SELECT product_id, product_category_name, product_category_name_english,
       coalesce(product_category_name_english, product_category_name) AS display_category
FROM raw_products LEFT JOIN raw_translations USING (product_category_name)
