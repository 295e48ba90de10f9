-- uses: complete_events
WITH seen AS (
    SELECT order_id, seq, attribute_name, texts[attribute_name] AS given,
           first_value(given) OVER (PARTITION BY order_id, attribute_name ORDER BY seq) AS kept_value
    FROM (SELECT *, unnest(['seller_id', 'product_id', 'estimated_delivery_date']) AS attribute_name
          FROM complete_events)
    WHERE given IS NOT NULL
)
SELECT order_id, attribute_name, count(DISTINCT given) AS distinct_values, kept_value,
       last(given ORDER BY seq) AS latest_value, min(seq) FILTER (given <> kept_value) AS first_change_seq
FROM seen
GROUP BY ALL
HAVING distinct_values > 1
