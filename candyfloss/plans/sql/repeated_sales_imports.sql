-- Sales equal to an earlier one in all but the id, by the distance to the nearest such id.
WITH pairs AS (
  SELECT id, amount, id - lag(id) OVER (
    PARTITION BY period, store_id, product_id, amount, cost, gross_profit, quantity, promo_code,
                 customer_phone_normalized, sold_at ORDER BY id) AS id_shift
  FROM shop_sales)
SELECT id_shift, count(*) AS sales, min(id) AS first_id, max(id) AS last_id,
       CAST(sum(amount) AS DECIMAL(24,2)) AS revenue
FROM pairs WHERE id_shift IS NOT NULL GROUP BY id_shift
