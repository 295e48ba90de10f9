-- uses: order_facts
SELECT DISTINCT seller_id, delivery::DATE AS delivery_date,
       count(*) OVER own AS delivered_30d, count(*) FILTER (is_late) OVER own AS late_30d,
       late_30d / delivered_30d AS late_rate_30d,
       count(*) FILTER (is_late) OVER market / count(*) OVER market AS market_late_rate_30d
FROM order_facts
WHERE delivery IS NOT NULL
WINDOW own AS (PARTITION BY seller_id ORDER BY delivery::DATE RANGE INTERVAL 29 DAYS PRECEDING),
       market AS (ORDER BY delivery::DATE RANGE INTERVAL 29 DAYS PRECEDING)
QUALIFY seller_id IS NOT NULL
