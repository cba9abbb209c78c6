-- Stored first-touch state with every sale folded in.
WITH s AS (SELECT * FROM shop_sales WHERE customer_phone_normalized IS NOT NULL),
agg AS (
  SELECT customer_phone_normalized AS phone_normalized,
         arg_min_null(promo_code, id) AS first_promo_code,
         arg_min_null(CAST(timezone('UTC', sold_at) AS DATE), id) AS first_purchase_date,
         arg_min_null(amount, id) AS first_purchase_sum,
         COUNT(*) AS n, SUM(amount) AS total,
         arg_max_null(CAST(timezone('UTC', sold_at) AS DATE), id) AS last_purchase_date
  FROM s GROUP BY 1
),
b AS (
  SELECT a.*, c.id AS first_campaign_id
  FROM agg a LEFT JOIN campaigns c ON c.promo_code = a.first_promo_code AND a.first_promo_code <> ''
)
SELECT COALESCE(st.phone_normalized, b.phone_normalized) AS phone_normalized,
       CASE WHEN st.phone_normalized IS NOT NULL THEN st.first_promo_code ELSE b.first_promo_code END AS first_promo_code,
       CASE WHEN st.phone_normalized IS NOT NULL THEN st.first_campaign_id ELSE b.first_campaign_id END AS first_campaign_id,
       CASE WHEN st.phone_normalized IS NOT NULL THEN st.first_purchase_date ELSE b.first_purchase_date END AS first_purchase_date,
       CASE WHEN st.phone_normalized IS NOT NULL THEN st.first_purchase_sum ELSE b.first_purchase_sum END AS first_purchase_sum,
       CAST(COALESCE(st.total_purchases, 0) + COALESCE(b.n, 0) AS BIGINT) AS total_purchases,
       CAST(COALESCE(st.total_sum, 0) + COALESCE(b.total, 0) AS DECIMAL(14,2)) AS total_sum,
       CASE WHEN b.phone_normalized IS NOT NULL THEN b.last_purchase_date ELSE st.last_purchase_date END AS last_purchase_date
FROM customer_attribution st FULL OUTER JOIN b ON b.phone_normalized = st.phone_normalized
