-- First-touch state with all sales folded in but those that repeat five earlier ones in a row.
WITH lines AS (
  SELECT *, row_number() OVER (ORDER BY id) AS place, list(
    {'a': period, 'b': store_id, 'c': product_id, 'd': amount, 'e': cost, 'f': gross_profit, 'g': quantity,
     'h': promo_code, 'i': customer_phone_normalized, 'j': sold_at}
    ) OVER (ORDER BY id ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS stretch
  FROM shop_sales),
starts AS (SELECT place, place - min(place) OVER (PARTITION BY stretch) >= 5 AS again FROM lines WHERE len(stretch) = 5),
marked AS (
  SELECT l.*, coalesce(bool_or(s.again) OVER (ORDER BY l.place ROWS BETWEEN 4 PRECEDING AND CURRENT ROW), false) AS removed
  FROM lines l LEFT JOIN starts s ON s.place = l.place),
customers AS (
  SELECT customer_phone_normalized AS phone,
         arg_min_null(promo_code, id) AS code,
         arg_min_null(CAST(timezone('UTC', sold_at) AS DATE), id) AS first_day,
         arg_min_null(amount, id) AS first_sum,
         arg_max_null(CAST(timezone('UTC', sold_at) AS DATE), id) FILTER (NOT removed) AS last_day,
         count(*) FILTER (NOT removed) AS n, sum(amount) FILTER (NOT removed) AS total,
         count(*) FILTER (removed) AS removed_n, sum(amount) FILTER (removed) AS removed_total
  FROM marked WHERE customer_phone_normalized IS NOT NULL GROUP BY 1)
SELECT coalesce(st.phone_normalized, b.phone) AS phone_normalized,
       CASE WHEN st.phone_normalized IS NULL THEN b.code ELSE st.first_promo_code END AS first_promo_code,
       CASE WHEN st.phone_normalized IS NULL THEN c.id ELSE st.first_campaign_id END AS first_campaign_id,
       CASE WHEN st.phone_normalized IS NULL THEN b.first_day ELSE st.first_purchase_date END AS first_purchase_date,
       CASE WHEN st.phone_normalized IS NULL THEN b.first_sum ELSE st.first_purchase_sum END AS first_purchase_sum,
       CAST(coalesce(st.total_purchases, 0) + coalesce(b.n, 0) AS BIGINT) AS total_purchases,
       CAST(coalesce(st.total_sum, 0) + coalesce(b.total, 0) AS DECIMAL(14,2)) AS total_sum,
       coalesce(b.last_day, st.last_purchase_date) AS last_purchase_date,
       CAST(coalesce(b.removed_n, 0) AS BIGINT) AS removed_purchases,
       CAST(coalesce(b.removed_total, 0) AS DECIMAL(24,2)) AS removed_sum
FROM customer_attribution st FULL OUTER JOIN customers b ON b.phone = st.phone_normalized
LEFT JOIN campaigns c ON c.promo_code = b.code AND b.code <> ''
