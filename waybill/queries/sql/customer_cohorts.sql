-- uses: distinct_orders
WITH purchases AS (
    SELECT person, purchase, date_trunc('month', min(purchase) OVER (PARTITION BY person))::DATE AS cohort_month
    FROM distinct_orders
    WHERE purchase IS NOT NULL AND person IS NOT NULL
)
SELECT cohort_month, date_diff('month', cohort_month, purchase::DATE)::INT AS months_since,
       count(DISTINCT person) AS active_people, count(*) AS order_count,
       count(DISTINCT person) / any_value(people) AS retention
FROM purchases
JOIN (SELECT cohort_month, count(DISTINCT person) AS people FROM purchases GROUP BY ALL) USING (cohort_month)
GROUP BY 1, 2
