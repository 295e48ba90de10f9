-- uses: order_facts
SELECT date_trunc('month', purchase)::DATE AS purchase_month, count(*) AS created_orders,
       count(*) FILTER (steps LIKE '1%') AS approved_orders,
       count(*) FILTER (steps LIKE '11%') AS shipped_orders,
       count(*) FILTER (steps LIKE '111%') AS delivered_orders,
       count(*) FILTER (steps = '1111') AS reviewed_orders,
       count(*) FILTER (steps LIKE '%0%1%') AS skipped_step_orders
FROM (SELECT purchase, concat((approval IS NOT NULL)::INT, (carrier IS NOT NULL)::INT,
                              (delivery IS NOT NULL)::INT, (review_score IS NOT NULL)::INT) AS steps
      FROM order_facts)
WHERE purchase IS NOT NULL
GROUP BY 1
