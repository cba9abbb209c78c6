-- Active campaigns whose lifetime revenue ROI is below 30 percent.
WITH spend AS (SELECT campaign_id AS id, SUM(cost) AS spent FROM campaign_daily GROUP BY 1),
     earned AS (SELECT promo_code, SUM(amount) AS revenue FROM shop_sales GROUP BY 1),
     k AS (
       SELECT c.id, c.name, CAST(spent AS DECIMAL(24,2)) AS spent,
              CAST(COALESCE(revenue, 0) AS DECIMAL(24,2)) AS revenue
       FROM campaigns c JOIN spend USING (id) LEFT JOIN earned USING (promo_code)
       WHERE c.status = 'active' AND spent > 0)
SELECT *, floor(CAST(revenue - spent AS DOUBLE) / CAST(spent AS DOUBLE) * 100 + 0.5) AS roi_percent
FROM k WHERE floor(CAST(revenue - spent AS DOUBLE) / CAST(spent AS DOUBLE) * 100 + 0.5) < 30
