-- Campaigns whose recorded spend exceeds a planned budget.
WITH spent AS (SELECT campaign_id, SUM(cost) AS spent FROM campaign_daily GROUP BY 1)
SELECT c.id, c.budget_planned, CAST(s.spent AS DECIMAL(24,2)) AS spent,
       CAST(s.spent - c.budget_planned AS DECIMAL(24,2)) AS overrun
FROM campaigns c JOIN spent s ON s.campaign_id = c.id
WHERE c.budget_planned > 0 AND s.spent > c.budget_planned
