-- Every shop in every month, with the change against the month before and the same month last year.
WITH s AS (SELECT *, CAST(date_trunc('month', sold_at) AS DATE) AS month FROM shop_sales),
months AS (
  SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM s),
cells AS (
  SELECT st.store_id, m.month, count(s.id) AS orders, CAST(coalesce(sum(amount), 0) AS DECIMAL(24,2)) AS revenue,
         count(DISTINCT customer_phone_normalized) AS customers
  FROM (SELECT DISTINCT store_id FROM s) st CROSS JOIN months m
  LEFT JOIN s ON s.store_id IS NOT DISTINCT FROM st.store_id AND s.month = m.month
  GROUP BY ALL)
SELECT c.store_id, strftime(c.month, '%Y-%m') AS period, c.orders, c.revenue, c.customers,
       CASE WHEN p.revenue > 0 THEN floor(CAST(c.revenue - p.revenue AS DOUBLE) / CAST(p.revenue AS DOUBLE) * 100 + 0.5) END,
       CASE WHEN y.revenue > 0 THEN floor(CAST(c.revenue - y.revenue AS DOUBLE) / CAST(y.revenue AS DOUBLE) * 100 + 0.5) END
FROM cells c
LEFT JOIN cells p ON p.store_id IS NOT DISTINCT FROM c.store_id AND p.month = c.month - INTERVAL 1 MONTH
LEFT JOIN cells y ON y.store_id IS NOT DISTINCT FROM c.store_id AND y.month = c.month - INTERVAL 1 YEAR
