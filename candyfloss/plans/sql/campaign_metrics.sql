-- Campaign detail KPIs: ROI on gross profit; codes NULL or '' have no sales.
WITH spent AS (SELECT campaign_id, SUM(cost) AS spent FROM campaign_daily GROUP BY 1),
per_code AS (SELECT promo_code AS code, SUM(amount) AS revenue, SUM(gross_profit) AS gross_profit,
                    COUNT(*) AS orders, COUNT(DISTINCT customer_phone_normalized) AS unique_customers
             FROM shop_sales WHERE promo_code IS NOT NULL AND promo_code <> '' GROUP BY 1),
t AS (
  SELECT c.id, c.name, ch.code AS channel_code, ch.name AS channel_name,
         CAST(COALESCE(s.spent, 0) AS DECIMAL(24,2)) AS spent,
         CAST(COALESCE(p.revenue, 0) AS DECIMAL(24,2)) AS revenue,
         CAST(COALESCE(p.gross_profit, 0) AS DECIMAL(24,2)) AS gross_profit,
         CAST(COALESCE(p.orders, 0) AS BIGINT) AS orders,
         CAST(COALESCE(p.unique_customers, 0) AS BIGINT) AS unique_customers
  FROM campaigns c JOIN channels ch ON ch.id = c.channel_id
  LEFT JOIN spent s ON s.campaign_id = c.id
  LEFT JOIN per_code p ON p.code = c.promo_code
)
SELECT *,
  CASE WHEN spent > 0 THEN floor(CAST(gross_profit - spent AS DOUBLE) / CAST(spent AS DOUBLE) * 100 + 0.5) END AS roi_percent,
  CASE WHEN spent > 0 THEN floor(CAST(revenue AS DOUBLE) / CAST(spent AS DOUBLE) * 100 + 0.5) / 100 END AS roas,
  CASE WHEN orders > 0 THEN floor(CAST(spent AS DOUBLE) / orders + 0.5) END AS cost_per_order,
  CASE WHEN orders > 0 THEN floor(CAST(revenue AS DOUBLE) / orders + 0.5) END AS avg_check
FROM t
