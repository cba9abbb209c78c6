-- Each coded campaign's 20 latest sales on its code.
SELECT c.id AS campaign_id,
       CAST(row_number() OVER (PARTITION BY c.id ORDER BY s.sold_at DESC, s.id DESC) AS INTEGER) AS rn,
       s.id, s.period, s.store_id, s.product_id, s.amount, s.gross_profit,
       s.customer_phone_normalized, s.sold_at
FROM campaigns c JOIN shop_sales s ON s.promo_code = c.promo_code
WHERE c.promo_code IS NOT NULL AND c.promo_code <> ''
QUALIFY rn <= 20
