-- uses: order_facts
SELECT CASE WHEN delivery IS NULL THEN 'undelivered'
            WHEN estimate IS NULL THEN 'no_estimate'
            WHEN NOT is_late THEN 'on_time'
            WHEN delivery::DATE - estimate::DATE >= 8 THEN 'late_8_plus'
            WHEN delivery::DATE - estimate::DATE >= 3 THEN 'late_3_7'
            ELSE 'late_0_2' END AS lateness_band,
       count(*) AS order_count,
       count(*) FILTER (review_score BETWEEN 1 AND 5) AS reviewed_orders,
       avg(review_score) FILTER (review_score BETWEEN 1 AND 5) AS avg_review_score,
       count(*) FILTER (review_score IN (1, 2)) / nullif(reviewed_orders, 0) AS low_score_share
FROM order_facts
GROUP BY 1
