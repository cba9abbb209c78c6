-- Newest 500 leads created 2024-01-01 .. 2026-06-30 (UTC days).
SELECT id, name, phone, source, utm_source, utm_campaign, channel_code, description, portions,
       status, revenue, created_at
FROM leads
WHERE CAST(timezone('UTC', created_at) AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2026-06-30'
ORDER BY created_at DESC, id DESC LIMIT 500
