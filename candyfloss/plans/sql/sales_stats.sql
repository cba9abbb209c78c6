-- Overall sales statistics, one row.
SELECT CAST(COUNT(*) AS BIGINT) AS total_orders,
       CAST(COALESCE(SUM(amount), 0) AS DECIMAL(24,2)) AS total_revenue,
       CAST(COALESCE(SUM(gross_profit), 0) AS DECIMAL(24,2)) AS total_gross_profit,
       CAST(COUNT(promo_code) AS BIGINT) AS orders_with_promo,
       CAST(COUNT(DISTINCT customer_phone_normalized) AS BIGINT) AS unique_customers,
       MIN(sold_at) AS first_sale, MAX(sold_at) AS last_sale
FROM shop_sales
