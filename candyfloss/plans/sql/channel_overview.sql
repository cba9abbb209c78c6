-- Channel overview for 2024-01-01 .. 2026-06-30: spend per channel code against
-- leads, won leads and won revenue, with KPIs rounded halves-up.
WITH spend AS (
  SELECT ch.code AS channel_code,
         SUM(d.cost) AS spend,
         SUM(d.clicks) AS clicks,
         SUM(d.impressions) AS impressions
  FROM campaign_daily d
  JOIN campaigns c ON c.id = d.campaign_id
  JOIN channels ch ON ch.id = c.channel_id
  WHERE d.date BETWEEN DATE '2024-01-01' AND DATE '2026-06-30'
  GROUP BY ch.code
),
lead_counts AS (
  SELECT COALESCE(channel_code, '__none__') AS channel_code,
         COUNT(*) AS leads,
         COUNT(*) FILTER (WHERE status = 'won') AS won,
         SUM(CASE WHEN status = 'won' THEN revenue END) AS revenue
  FROM leads
  WHERE CAST(timezone('UTC', created_at) AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2026-06-30'
  GROUP BY 1
),
merged AS (
  SELECT COALESCE(s.channel_code, l.channel_code) AS channel_code,
         CAST(COALESCE(s.spend, 0) AS DECIMAL(24,2)) AS spend,
         CAST(COALESCE(s.clicks, 0) AS BIGINT) AS clicks,
         CAST(COALESCE(s.impressions, 0) AS BIGINT) AS impressions,
         CAST(COALESCE(l.leads, 0) AS BIGINT) AS leads,
         CAST(COALESCE(l.won, 0) AS BIGINT) AS won,
         CAST(COALESCE(l.revenue, 0) AS DECIMAL(24,2)) AS revenue
  FROM spend s FULL OUTER JOIN lead_counts l ON s.channel_code = l.channel_code
)
SELECT m.channel_code,
       CASE WHEN m.channel_code = '__none__' THEN 'Без атрибуции (прямые/неизвестно)'
            ELSE COALESCE(ch.name, m.channel_code) END AS channel_name,
       m.spend, m.clicks, m.impressions, m.leads, m.won, m.revenue,
       CASE WHEN m.leads > 0 THEN floor(CAST(m.spend AS DOUBLE) / m.leads + 0.5) END AS cpl,
       CASE WHEN m.won > 0 THEN floor(CAST(m.spend AS DOUBLE) / m.won + 0.5) END AS cac,
       CASE WHEN m.leads > 0 THEN floor(CAST(m.won AS DOUBLE) / m.leads * 100 * 100 + 0.5) / 100 END AS conversion,
       CASE WHEN m.spend > 0 AND m.revenue > 0
            THEN floor(CAST(m.revenue AS DOUBLE) / CAST(m.spend AS DOUBLE) * 100 + 0.5) / 100 END AS roas,
       CASE WHEN m.revenue > 0
            THEN floor(CAST(m.spend AS DOUBLE) / CAST(m.revenue AS DOUBLE) * 100 * 100 + 0.5) / 100 END AS drr
FROM merged m LEFT JOIN channels ch ON ch.code = m.channel_code
ORDER BY m.spend DESC, m.leads DESC, m.channel_code
