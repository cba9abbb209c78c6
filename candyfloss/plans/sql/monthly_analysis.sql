-- Per sales month: campaigns selected for the month and the month's sales statistics.
WITH months AS (SELECT DISTINCT period, CAST(period || '-01' AS DATE) AS month_start FROM shop_sales),
sel AS (
  SELECT m.period, COUNT(*) AS campaigns_count
  FROM campaigns c JOIN channels ch ON ch.id = c.channel_id
  JOIN months m
    ON strftime(c.start_date, '%Y-%m') = m.period
    OR strftime(c.end_date, '%Y-%m') = m.period
    OR (c.start_date <= m.month_start AND (c.end_date IS NULL OR c.end_date >= m.month_start))
  WHERE c.status IN ('active', 'completed', 'paused')
  GROUP BY m.period
),
st AS (
  SELECT period, COUNT(*) AS total_orders, SUM(amount) AS total_revenue,
         COUNT(DISTINCT customer_phone_normalized) AS unique_customers,
         COUNT(promo_code) AS orders_with_promo
  FROM shop_sales GROUP BY period
)
SELECT m.period AS period_label,
       CAST(COALESCE(sel.campaigns_count, 0) AS BIGINT) AS campaigns_count,
       CAST(COALESCE(st.total_orders, 0) AS BIGINT) AS total_orders,
       CAST(COALESCE(st.total_revenue, 0) AS DECIMAL(24,2)) AS total_revenue,
       CAST(COALESCE(st.unique_customers, 0) AS BIGINT) AS unique_customers,
       CAST(COALESCE(st.orders_with_promo, 0) AS BIGINT) AS orders_with_promo
FROM months m LEFT JOIN sel ON sel.period = m.period LEFT JOIN st ON st.period = m.period
WHERE COALESCE(sel.campaigns_count, 0) > 0 OR COALESCE(st.total_orders, 0) > 0
