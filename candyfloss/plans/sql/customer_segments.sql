-- Customers with grades from 1 to 5 by the share of customers that are strictly worse.
WITH c AS (
  SELECT customer_phone_normalized AS phone, max(CAST(sold_at AS DATE)) AS last_purchase,
         count(*) AS orders, CAST(sum(amount) AS DECIMAL(24,2)) AS revenue
  FROM shop_sales WHERE customer_phone_normalized IS NOT NULL GROUP BY 1)
SELECT phone, last_purchase, orders, revenue,
       1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER () AS recency,
       1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS frequency,
       1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () AS monetary
FROM c
