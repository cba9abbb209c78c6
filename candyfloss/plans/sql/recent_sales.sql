-- The 50 latest sales.
SELECT id, period, store_id, product_id, amount, cost, gross_profit, quantity, promo_code,
       customer_phone_normalized, sold_at
FROM shop_sales ORDER BY sold_at DESC, id DESC LIMIT 50
