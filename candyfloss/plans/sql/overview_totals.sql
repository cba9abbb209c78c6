-- Grand totals of the channel overview for 2024-01-01 .. 2026-06-30, KPIs from the totals.
WITH spend AS (
  SELECT SUM(d.cost) AS spend, SUM(d.clicks) AS clicks, SUM(d.impressions) AS impressions
  FROM campaign_daily d
  JOIN campaigns c ON c.id = d.campaign_id
  JOIN channels ch ON ch.id = c.channel_id
  WHERE d.date BETWEEN DATE '2024-01-01' AND DATE '2026-06-30'
),
lead_counts AS (
  SELECT COUNT(*) AS leads,
         COUNT(*) FILTER (WHERE status = 'won') AS won,
         SUM(CASE WHEN status = 'won' THEN revenue END) AS revenue
  FROM leads
  WHERE CAST(timezone('UTC', created_at) AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2026-06-30'
),
t AS (
  SELECT CAST(COALESCE(s.spend, 0) AS DECIMAL(24,2)) AS spend,
         CAST(COALESCE(s.clicks, 0) AS BIGINT) AS clicks,
         CAST(COALESCE(s.impressions, 0) AS BIGINT) AS impressions,
         CAST(COALESCE(l.leads, 0) AS BIGINT) AS leads,
         CAST(COALESCE(l.won, 0) AS BIGINT) AS won,
         CAST(COALESCE(l.revenue, 0) AS DECIMAL(24,2)) AS revenue
  FROM spend s CROSS JOIN lead_counts l
)
SELECT spend, clicks, impressions, leads, won, revenue,
       CASE WHEN leads > 0 THEN floor(CAST(spend AS DOUBLE) / leads + 0.5) END AS cpl,
       CASE WHEN won > 0 THEN floor(CAST(spend AS DOUBLE) / won + 0.5) END AS cac,
       CASE WHEN leads > 0 THEN floor(CAST(won AS DOUBLE) / leads * 100 * 100 + 0.5) / 100 END AS conversion,
       CASE WHEN spend > 0 AND revenue > 0
            THEN floor(CAST(revenue AS DOUBLE) / CAST(spend AS DOUBLE) * 100 + 0.5) / 100 END AS roas,
       CASE WHEN revenue > 0
            THEN floor(CAST(spend AS DOUBLE) / CAST(revenue AS DOUBLE) * 100 * 100 + 0.5) / 100 END AS drr
FROM t
