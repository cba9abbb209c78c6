-- First-touch attribution per phone from the first imported sale.
WITH s AS (SELECT * FROM shop_sales WHERE customer_phone_normalized IS NOT NULL),
agg AS (
  SELECT customer_phone_normalized AS phone_normalized,
         arg_min_null(promo_code, id) AS first_promo_code,
         arg_min_null(CAST(timezone('UTC', sold_at) AS DATE), id) AS first_purchase_date,
         arg_min_null(amount, id) AS first_purchase_sum,
         CAST(COUNT(*) AS BIGINT) AS total_purchases,
         CAST(SUM(amount) AS DECIMAL(14,2)) AS total_sum,
         arg_max_null(CAST(timezone('UTC', sold_at) AS DATE), id) AS last_purchase_date
  FROM s GROUP BY 1
)
SELECT a.phone_normalized, a.first_promo_code, c.id AS first_campaign_id, a.first_purchase_date,
       a.first_purchase_sum, a.total_purchases, a.total_sum, a.last_purchase_date
FROM agg a LEFT JOIN campaigns c ON c.promo_code = a.first_promo_code AND a.first_promo_code <> ''
