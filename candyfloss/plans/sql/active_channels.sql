-- Active channels by category, name and id.
SELECT id, code, name, category, api_integration, is_active, notes
FROM channels WHERE is_active ORDER BY category, name, id
