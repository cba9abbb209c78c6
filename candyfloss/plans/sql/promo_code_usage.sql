-- Uses of each registered promo code against expiry, limit and activity.
SELECT p.code, p.campaign_id,
       CAST(COUNT(s.id) AS BIGINT) AS uses,
       CAST(COUNT(s.id) FILTER (WHERE p.expires_at IS NOT NULL
            AND CAST(timezone('UTC', s.sold_at) AS DATE) > p.expires_at) AS BIGINT) AS late_uses,
       (p.max_uses IS NOT NULL AND COUNT(s.id) > p.max_uses) AS over_limit,
       CAST(CASE WHEN NOT p.active THEN COUNT(s.id) ELSE 0 END AS BIGINT) AS inactive_uses,
       CAST(COALESCE(SUM(s.amount), 0) AS DECIMAL(24,2)) AS revenue
FROM promo_codes p LEFT JOIN shop_sales s ON s.promo_code = p.code
GROUP BY p.code, p.campaign_id, p.max_uses, p.active
