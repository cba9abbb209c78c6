-- The 50 latest reports without model, prompt data or HTML.
SELECT id, period_type, period_label, generated_at, insights, sent_to_telegram
FROM reports ORDER BY generated_at DESC, id DESC LIMIT 50
