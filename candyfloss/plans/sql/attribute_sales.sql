-- Each sale with the campaign of its exact promo code.
SELECT s.id, s.promo_code, c.id AS campaign_id
FROM shop_sales s LEFT JOIN campaigns c
  ON c.promo_code = s.promo_code AND s.promo_code <> ''
