-- Sales statistics per ISO week of the UTC sale date.
SELECT strftime(CAST(timezone('UTC', sold_at) AS DATE), '%G-W%V') AS week,
       CAST(COUNT(*) AS BIGINT) AS total_orders,
       CAST(SUM(amount) AS DECIMAL(24,2)) AS total_revenue,
       CAST(COUNT(DISTINCT customer_phone_normalized) AS BIGINT) AS unique_customers,
       CAST(COUNT(promo_code) AS BIGINT) AS orders_with_promo
FROM shop_sales GROUP BY 1
