-- Per phone, code and campaign of its last imported coded sale.
WITH s AS (SELECT * FROM shop_sales WHERE customer_phone_normalized IS NOT NULL
           AND promo_code IS NOT NULL AND promo_code <> ''),
agg AS (SELECT customer_phone_normalized AS phone, arg_max_null(promo_code, id) AS last_promo_code,
               arg_max_null(CAST(timezone('UTC', sold_at) AS DATE), id) AS last_touch_date,
               CAST(COUNT(*) AS BIGINT) AS coded_orders
        FROM s GROUP BY 1)
SELECT a.phone, a.last_promo_code, c.id AS last_campaign_id, a.last_touch_date, a.coded_orders
FROM agg a LEFT JOIN campaigns c ON c.promo_code = a.last_promo_code
