-- Each month's ten best products by revenue.
WITH p AS (SELECT period, product_id, CAST(SUM(amount) AS DECIMAL(24,2)) AS revenue,
                  CAST(COUNT(*) AS BIGINT) AS orders
           FROM shop_sales WHERE product_id IS NOT NULL GROUP BY 1, 2)
SELECT period, CAST(row_number() OVER (PARTITION BY period ORDER BY revenue DESC, product_id) AS INTEGER) AS rn,
       product_id, revenue, orders
FROM p QUALIFY rn <= 10
