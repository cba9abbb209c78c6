-- Revenue-ROI band of each month's campaigns.
WITH months AS (SELECT DISTINCT period, CAST(period || '-01' AS DATE) AS month_start FROM shop_sales),
spent AS (SELECT campaign_id, SUM(cost) AS spent FROM campaign_daily GROUP BY 1),
per_code AS (SELECT promo_code AS code, SUM(amount) AS revenue FROM shop_sales
             WHERE promo_code IS NOT NULL GROUP BY 1),
t AS (
  SELECT c.id, c.start_date, c.end_date,
         CAST(COALESCE(s.spent, 0) AS DECIMAL(24,2)) AS spent,
         CAST(COALESCE(p.revenue, 0) AS DECIMAL(24,2)) AS revenue
  FROM campaigns c JOIN channels ch ON ch.id = c.channel_id
  LEFT JOIN spent s ON s.campaign_id = c.id
  LEFT JOIN per_code p ON p.code = c.promo_code
  WHERE c.status IN ('active', 'completed', 'paused')
),
r AS (
  SELECT m.period, t.id,
         CASE WHEN t.spent > 0 THEN floor(CAST(t.revenue - t.spent AS DOUBLE) / CAST(t.spent AS DOUBLE) * 100 + 0.5) END AS roi_percent
  FROM t JOIN months m
    ON strftime(t.start_date, '%Y-%m') = m.period
    OR strftime(t.end_date, '%Y-%m') = m.period
    OR (t.start_date <= m.month_start AND (t.end_date IS NULL OR t.end_date >= m.month_start))
)
SELECT period, id, roi_percent,
       CASE WHEN roi_percent IS NULL THEN 'no-data' WHEN roi_percent > 100 THEN 'good'
            WHEN roi_percent >= 30 THEN 'normal' WHEN roi_percent >= 0 THEN 'poor' ELSE 'loss' END AS band
FROM r
