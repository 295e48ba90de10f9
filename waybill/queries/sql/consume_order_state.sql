-- uses: folded_orders
SELECT * EXCLUDE (replay, extra) FROM folded_orders WHERE replay = 'queue'
