-- Each sale belongs to the latest lead of its phone created up to the day of the sale.
WITH keyed AS (
  SELECT *, regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM leads),
people AS (
  SELECT id, channel_code, status, created_at,
         CASE WHEN length(digits) = 11 AND digits LIKE '8%' THEN '7' || substr(digits, 2)
              WHEN length(digits) >= 10 THEN digits END AS phone
  FROM keyed),
owned AS (
  SELECT s.id, s.amount, s.sold_at,
         (SELECT arg_max(p.id, (p.created_at, p.id)) FROM people p
          WHERE p.phone = s.customer_phone_normalized
            AND CAST(p.created_at AS DATE) <= CAST(s.sold_at AS DATE)) AS lead_id
  FROM shop_sales s)
SELECT p.id, channel_code, status, phone, count(o.id) AS orders,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(24,2)) AS revenue, min(sold_at) AS first_order_at
FROM people p LEFT JOIN owned o ON o.lead_id = p.id
GROUP BY p.id, channel_code, status, phone
