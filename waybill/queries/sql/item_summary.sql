-- uses: item_totals
SELECT * FROM item_totals
