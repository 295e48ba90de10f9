WITH RECURSIVE people AS (
    SELECT customer_id, customer_unique_id AS person
    FROM raw_customers
    WHERE regexp_matches(customer_unique_id, '[^\s\pZ]')
), reviewed AS (
    SELECT DISTINCT person, review_id
    FROM people JOIN raw_orders USING (customer_id) JOIN raw_reviews USING (order_id)
    WHERE regexp_matches(customer_id, '[^\s\pZ]') AND regexp_matches(order_id, '[^\s\pZ]')
      AND regexp_matches(review_id, '[^\s\pZ]')
), reachable(person, other) AS (
    SELECT person, person FROM people
    UNION
    SELECT reachable.person, b.person
    FROM reachable JOIN reviewed a ON a.person = other JOIN reviewed b ON b.review_id = a.review_id
)
SELECT person AS customer_unique_id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY ALL
