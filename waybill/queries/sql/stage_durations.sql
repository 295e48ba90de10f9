-- uses: order_facts
WITH spans AS (
    SELECT date_trunc('month', purchase)::DATE AS purchase_month,
           unnest(['approval', 'handling', 'transit', 'total']) AS stage,
           epoch_us(unnest([approval, carrier, delivery, delivery]))
               - epoch_us(unnest([purchase, approval, carrier, purchase])) AS micros
    FROM order_facts
    WHERE purchase IS NOT NULL
)
SELECT purchase_month, stage, len(durations) AS order_count, list_avg(durations) AS mean_seconds,
       durations[ceil(0.5 * order_count)::BIGINT] AS p50_seconds,
       durations[ceil(0.9 * order_count)::BIGINT] AS p90_seconds,
       durations[ceil(0.99 * order_count)::BIGINT] AS p99_seconds
FROM (SELECT purchase_month, stage, list(micros // 1000000 ORDER BY micros) AS durations
      FROM spans WHERE micros >= 0 GROUP BY ALL)
