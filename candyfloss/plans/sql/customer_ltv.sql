-- Lifetime value per customer phone.
SELECT customer_phone_normalized AS phone, CAST(COUNT(*) AS BIGINT) AS orders,
       CAST(SUM(amount) AS DECIMAL(24,2)) AS revenue,
       CAST(SUM(gross_profit) AS DECIMAL(24,2)) AS gross_profit,
       MIN(sold_at) AS first_sale, MAX(sold_at) AS last_sale,
       floor(CAST(SUM(amount) AS DOUBLE) / COUNT(*) + 0.5) AS avg_check
FROM shop_sales WHERE customer_phone_normalized IS NOT NULL GROUP BY 1
