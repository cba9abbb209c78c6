-- Days of each campaign up to 2026-06-30 that have no daily row.
WITH days AS (
  SELECT id AS campaign_id,
         CAST(unnest(range(start_date, least(COALESCE(end_date, DATE '2026-06-30'), DATE '2026-06-30') + 1,
                           INTERVAL 1 DAY)) AS DATE) AS date
  FROM campaigns)
SELECT campaign_id, date FROM days ANTI JOIN campaign_daily USING (campaign_id, date)
