-- Per ISO week with sales: campaigns selected for the week and the week's sales statistics.
WITH st AS (
  SELECT strftime(sold_at, '%G-W%V') AS week, CAST(min(date_trunc('week', sold_at)) AS DATE) AS monday,
         count(*) AS total_orders, sum(amount) AS total_revenue,
         count(DISTINCT customer_phone_normalized) AS unique_customers, count(promo_code) AS orders_with_promo
  FROM shop_sales GROUP BY 1)
SELECT week AS period_label,
       (SELECT count(*) FROM campaigns c JOIN channels ch ON ch.id = c.channel_id
        WHERE status IN ('active', 'completed', 'paused')
          AND (start_date BETWEEN monday AND monday + 6 OR end_date BETWEEN monday AND monday + 6
               OR (start_date <= monday AND coalesce(end_date, monday) >= monday))) AS campaigns_count,
       total_orders, CAST(total_revenue AS DECIMAL(24,2)) AS total_revenue, unique_customers, orders_with_promo
FROM st
