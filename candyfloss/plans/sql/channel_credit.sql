-- Each sale's amount, shared equally among the channels that had reached its phone by that day.
WITH digits AS (
  SELECT regexp_replace(phone, '[^0-9]', '', 'g') AS d, channel_code AS code, CAST(created_at AS DATE) AS day FROM leads),
sold AS (
  SELECT s.id, s.amount, s.customer_phone_normalized AS phone, CAST(s.sold_at AS DATE) AS day,
         (SELECT ch.code FROM channels ch WHERE ch.id = (
            SELECT arg_min(c.channel_id, c.id) FROM campaigns c
            WHERE c.promo_code = s.promo_code AND c.promo_code <> '')) AS code
  FROM shop_sales s),
touches AS (
  SELECT phone, code, min(day) AS since FROM (
    SELECT CASE WHEN length(d) = 11 AND d LIKE '8%' THEN '7' || substr(d, 2)
                WHEN length(d) >= 10 THEN d END AS phone, code, day FROM digits
    UNION ALL SELECT phone, code, day FROM sold)
  WHERE phone IS NOT NULL AND code <> '' GROUP BY ALL),
reached AS (
  SELECT s.id, s.amount, t.code FROM sold s JOIN touches t ON t.phone = s.phone AND t.since <= s.day
  UNION ALL SELECT id, amount, code FROM sold WHERE phone IS NULL AND code IS NOT NULL),
shares AS (SELECT id, code, amount / CAST(count(*) OVER (PARTITION BY id) AS DOUBLE) AS share FROM reached)
SELECT code AS channel_code, count(*) AS sales, sum(share) AS revenue FROM shares GROUP BY code
UNION ALL
SELECT '__none__', count(*), CAST(sum(amount) AS DOUBLE) FROM sold
WHERE id NOT IN (SELECT id FROM reached) HAVING count(*) > 0
