-- uses: seller_order_totals
SELECT * FROM seller_order_totals
