-- uses: daily_totals
SELECT * EXCLUDE (avg_delivery_days) FROM daily_totals ORDER BY event_date DESC LIMIT 30
