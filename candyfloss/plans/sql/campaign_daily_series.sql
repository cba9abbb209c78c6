-- Daily series of every campaign, date ascending.
SELECT d.campaign_id, d.date, d.cost, d.impressions, d.clicks, d.conversions, d.source
FROM campaign_daily d WHERE d.campaign_id IN (SELECT id FROM campaigns)
ORDER BY d.campaign_id, d.date
