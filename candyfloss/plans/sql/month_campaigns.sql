-- Campaigns of each sales month with lifetime spend, revenue, orders, customers and revenue ROI.
WITH months AS (SELECT DISTINCT period, CAST(period || '-01' AS DATE) AS month_start FROM shop_sales),
spent AS (SELECT campaign_id, SUM(cost) AS spent FROM campaign_daily GROUP BY 1),
per_code AS (SELECT promo_code AS code, SUM(amount) AS revenue, COUNT(*) AS orders,
                    COUNT(DISTINCT customer_phone_normalized) AS unique_customers
             FROM shop_sales WHERE promo_code IS NOT NULL GROUP BY 1),
t AS (
  SELECT c.*, ch.name AS channel_name, ch.category AS channel_category,
         CAST(COALESCE(s.spent, 0) AS DECIMAL(24,2)) AS spent,
         CAST(COALESCE(p.revenue, 0) AS DECIMAL(24,2)) AS revenue,
         CAST(COALESCE(p.orders, 0) AS BIGINT) AS orders,
         CAST(COALESCE(p.unique_customers, 0) AS BIGINT) AS unique_customers
  FROM campaigns c JOIN channels ch ON ch.id = c.channel_id
  LEFT JOIN spent s ON s.campaign_id = c.id
  LEFT JOIN per_code p ON p.code = c.promo_code
  WHERE c.status IN ('active', 'completed', 'paused')
)
SELECT m.period, t.id, t.name, t.channel_name, t.channel_category, t.promo_code, t.budget_planned,
       t.status, t.goal, t.partner_name, t.spent, t.revenue, t.orders, t.unique_customers,
       CASE WHEN t.spent > 0 THEN floor(CAST(t.revenue - t.spent AS DOUBLE) / CAST(t.spent AS DOUBLE) * 100 + 0.5) END AS roi_percent
FROM t JOIN months m
  ON strftime(t.start_date, '%Y-%m') = m.period
  OR strftime(t.end_date, '%Y-%m') = m.period
  OR (t.start_date <= m.month_start AND (t.end_date IS NULL OR t.end_date >= m.month_start))
ORDER BY m.period, t.revenue DESC, t.id
