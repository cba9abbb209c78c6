-- Each campaign's 200 latest daily rows.
SELECT id, campaign_id, date, cost, impressions, clicks, conversions, source, imported_at
FROM campaign_daily
QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY date DESC) <= 200
