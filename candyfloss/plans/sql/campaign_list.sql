-- Campaign list: lifetime spend, promo-code revenue ('' matches ''), revenue ROI, ROAS, cost per order.
WITH spent AS (SELECT campaign_id, SUM(cost) AS spent FROM campaign_daily GROUP BY 1),
per_code AS (SELECT promo_code AS code, SUM(amount) AS revenue, COUNT(*) AS orders
             FROM shop_sales WHERE promo_code IS NOT NULL GROUP BY 1),
t AS (
  SELECT c.id, c.name, c.promo_code, c.start_date, c.end_date, c.budget_planned, c.goal, c.status,
         c.channel_id, ch.code AS channel_code, ch.name AS channel_name, ch.category AS channel_category,
         CAST(COALESCE(s.spent, 0) AS DECIMAL(24,2)) AS spent_actual,
         CAST(COALESCE(p.revenue, 0) AS DECIMAL(24,2)) AS revenue_total,
         CAST(COALESCE(p.orders, 0) AS BIGINT) AS orders_count
  FROM campaigns c JOIN channels ch ON ch.id = c.channel_id
  LEFT JOIN spent s ON s.campaign_id = c.id
  LEFT JOIN per_code p ON p.code = c.promo_code
)
SELECT *,
  CASE WHEN spent_actual > 0 THEN floor(CAST(revenue_total - spent_actual AS DOUBLE) / CAST(spent_actual AS DOUBLE) * 100 + 0.5) END AS roi_percent,
  CASE WHEN spent_actual > 0 THEN floor(CAST(revenue_total AS DOUBLE) / CAST(spent_actual AS DOUBLE) * 100 + 0.5) / 100 END AS roas,
  CASE WHEN orders_count > 0 THEN floor(CAST(spent_actual AS DOUBLE) / orders_count + 0.5) END AS cost_per_order
FROM t ORDER BY start_date DESC, id DESC
