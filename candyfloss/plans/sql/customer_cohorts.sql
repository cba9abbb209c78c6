-- Customers by the month of their first purchase and the months since.
WITH buyers AS (
  SELECT customer_phone_normalized AS phone, date_trunc('month', min(sold_at)) AS born
  FROM shop_sales WHERE customer_phone_normalized IS NOT NULL GROUP BY 1),
sizes AS (SELECT born, count(*) AS size FROM buyers GROUP BY 1),
cells AS (
  SELECT born, datediff('month', born, sold_at) AS months_since, count(DISTINCT phone) AS customers,
         count(*) AS orders, sum(amount) AS revenue
  FROM shop_sales JOIN buyers ON phone = customer_phone_normalized GROUP BY 1, 2)
SELECT strftime(born, '%Y-%m') AS cohort, CAST(months_since AS INT) AS months_since, customers, orders,
       CAST(revenue AS DECIMAL(24,2)) AS revenue,
       floor(CAST(customers AS DOUBLE) / size * 100 * 100 + 0.5) / 100 AS retention,
       floor(CAST((SELECT sum(c.revenue) FROM cells c
                   WHERE c.born = cells.born AND c.months_since <= cells.months_since) AS DOUBLE)
             / size * 100 + 0.5) / 100 AS ltv
FROM cells JOIN sizes USING (born)
