-- Every broken schema rule of every stored row.
SELECT 'shop_sales' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null' AS rule, 'id' AS "column" FROM shop_sales WHERE id IS NULL
UNION ALL
SELECT 'shop_sales' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null' AS rule, 'period' AS "column" FROM shop_sales WHERE period IS NULL
UNION ALL
SELECT 'shop_sales' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null' AS rule, 'amount' AS "column" FROM shop_sales WHERE amount IS NULL
UNION ALL
SELECT 'shop_sales' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null' AS rule, 'cost' AS "column" FROM shop_sales WHERE cost IS NULL
UNION ALL
SELECT 'shop_sales' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null' AS rule, 'gross_profit' AS "column" FROM shop_sales WHERE gross_profit IS NULL
UNION ALL
SELECT 'shop_sales' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null' AS rule, 'quantity' AS "column" FROM shop_sales WHERE quantity IS NULL
UNION ALL
SELECT 'shop_sales' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null' AS rule, 'sold_at' AS "column" FROM shop_sales WHERE sold_at IS NULL
UNION ALL
SELECT 'channels' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null' AS rule, 'id' AS "column" FROM channels WHERE id IS NULL
UNION ALL
SELECT 'channels' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null' AS rule, 'code' AS "column" FROM channels WHERE code IS NULL
UNION ALL
SELECT 'channels' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null' AS rule, 'name' AS "column" FROM channels WHERE name IS NULL
UNION ALL
SELECT 'channels' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null' AS rule, 'category' AS "column" FROM channels WHERE category IS NULL
UNION ALL
SELECT 'channels' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null' AS rule, 'api_integration' AS "column" FROM channels WHERE api_integration IS NULL
UNION ALL
SELECT 'channels' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null' AS rule, 'is_active' AS "column" FROM channels WHERE is_active IS NULL
UNION ALL
SELECT 'channels' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null' AS rule, 'created_at' AS "column" FROM channels WHERE created_at IS NULL
UNION ALL
SELECT 'campaigns' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null' AS rule, 'id' AS "column" FROM campaigns WHERE id IS NULL
UNION ALL
SELECT 'campaigns' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null' AS rule, 'name' AS "column" FROM campaigns WHERE name IS NULL
UNION ALL
SELECT 'campaigns' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null' AS rule, 'channel_id' AS "column" FROM campaigns WHERE channel_id IS NULL
UNION ALL
SELECT 'campaigns' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null' AS rule, 'start_date' AS "column" FROM campaigns WHERE start_date IS NULL
UNION ALL
SELECT 'campaigns' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null' AS rule, 'budget_planned' AS "column" FROM campaigns WHERE budget_planned IS NULL
UNION ALL
SELECT 'campaigns' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null' AS rule, 'status' AS "column" FROM campaigns WHERE status IS NULL
UNION ALL
SELECT 'campaigns' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null' AS rule, 'created_at' AS "column" FROM campaigns WHERE created_at IS NULL
UNION ALL
SELECT 'campaigns' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null' AS rule, 'updated_at' AS "column" FROM campaigns WHERE updated_at IS NULL
UNION ALL
SELECT 'campaign_daily' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null' AS rule, 'id' AS "column" FROM campaign_daily WHERE id IS NULL
UNION ALL
SELECT 'campaign_daily' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null' AS rule, 'campaign_id' AS "column" FROM campaign_daily WHERE campaign_id IS NULL
UNION ALL
SELECT 'campaign_daily' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null' AS rule, 'date' AS "column" FROM campaign_daily WHERE date IS NULL
UNION ALL
SELECT 'campaign_daily' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null' AS rule, 'cost' AS "column" FROM campaign_daily WHERE cost IS NULL
UNION ALL
SELECT 'campaign_daily' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null' AS rule, 'source' AS "column" FROM campaign_daily WHERE source IS NULL
UNION ALL
SELECT 'campaign_daily' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null' AS rule, 'imported_at' AS "column" FROM campaign_daily WHERE imported_at IS NULL
UNION ALL
SELECT 'customer_attribution' AS table_name, CAST(phone_normalized AS VARCHAR) AS row_key, 'not_null' AS rule, 'phone_normalized' AS "column" FROM customer_attribution WHERE phone_normalized IS NULL
UNION ALL
SELECT 'customer_attribution' AS table_name, CAST(phone_normalized AS VARCHAR) AS row_key, 'not_null' AS rule, 'first_purchase_date' AS "column" FROM customer_attribution WHERE first_purchase_date IS NULL
UNION ALL
SELECT 'customer_attribution' AS table_name, CAST(phone_normalized AS VARCHAR) AS row_key, 'not_null' AS rule, 'first_purchase_sum' AS "column" FROM customer_attribution WHERE first_purchase_sum IS NULL
UNION ALL
SELECT 'customer_attribution' AS table_name, CAST(phone_normalized AS VARCHAR) AS row_key, 'not_null' AS rule, 'total_purchases' AS "column" FROM customer_attribution WHERE total_purchases IS NULL
UNION ALL
SELECT 'customer_attribution' AS table_name, CAST(phone_normalized AS VARCHAR) AS row_key, 'not_null' AS rule, 'total_sum' AS "column" FROM customer_attribution WHERE total_sum IS NULL
UNION ALL
SELECT 'customer_attribution' AS table_name, CAST(phone_normalized AS VARCHAR) AS row_key, 'not_null' AS rule, 'updated_at' AS "column" FROM customer_attribution WHERE updated_at IS NULL
UNION ALL
SELECT 'promo_codes' AS table_name, CAST(code AS VARCHAR) AS row_key, 'not_null' AS rule, 'code' AS "column" FROM promo_codes WHERE code IS NULL
UNION ALL
SELECT 'promo_codes' AS table_name, CAST(code AS VARCHAR) AS row_key, 'not_null' AS rule, 'campaign_id' AS "column" FROM promo_codes WHERE campaign_id IS NULL
UNION ALL
SELECT 'promo_codes' AS table_name, CAST(code AS VARCHAR) AS row_key, 'not_null' AS rule, 'active' AS "column" FROM promo_codes WHERE active IS NULL
UNION ALL
SELECT 'promo_codes' AS table_name, CAST(code AS VARCHAR) AS row_key, 'not_null' AS rule, 'created_at' AS "column" FROM promo_codes WHERE created_at IS NULL
UNION ALL
SELECT 'reports' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null' AS rule, 'id' AS "column" FROM reports WHERE id IS NULL
UNION ALL
SELECT 'reports' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null' AS rule, 'period_type' AS "column" FROM reports WHERE period_type IS NULL
UNION ALL
SELECT 'reports' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null' AS rule, 'period_label' AS "column" FROM reports WHERE period_label IS NULL
UNION ALL
SELECT 'reports' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null' AS rule, 'generated_at' AS "column" FROM reports WHERE generated_at IS NULL
UNION ALL
SELECT 'reports' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null' AS rule, 'report_html' AS "column" FROM reports WHERE report_html IS NULL
UNION ALL
SELECT 'reports' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null' AS rule, 'sent_to_telegram' AS "column" FROM reports WHERE sent_to_telegram IS NULL
UNION ALL
SELECT 'leads' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null' AS rule, 'id' AS "column" FROM leads WHERE id IS NULL
UNION ALL
SELECT 'leads' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null' AS rule, 'status' AS "column" FROM leads WHERE status IS NULL
UNION ALL
SELECT 'leads' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null' AS rule, 'revenue' AS "column" FROM leads WHERE revenue IS NULL
UNION ALL
SELECT 'leads' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null' AS rule, 'created_at' AS "column" FROM leads WHERE created_at IS NULL
UNION ALL
SELECT 'channels' AS table_name, CAST(id AS VARCHAR) AS row_key, 'enum' AS rule, 'category' AS "column" FROM channels WHERE category IS NOT NULL AND category NOT IN ('paid_online', 'paid_offline', 'organic', 'partnership')
UNION ALL
SELECT 'campaigns' AS table_name, CAST(id AS VARCHAR) AS row_key, 'enum' AS rule, 'goal' AS "column" FROM campaigns WHERE goal IS NOT NULL AND goal NOT IN ('sales', 'leads', 'reach', 'traffic')
UNION ALL
SELECT 'campaigns' AS table_name, CAST(id AS VARCHAR) AS row_key, 'enum' AS rule, 'status' AS "column" FROM campaigns WHERE status IS NOT NULL AND status NOT IN ('planned', 'active', 'paused', 'completed', 'archived')
UNION ALL
SELECT 'promo_codes' AS table_name, CAST(code AS VARCHAR) AS row_key, 'enum' AS rule, 'discount_type' AS "column" FROM promo_codes WHERE discount_type IS NOT NULL AND discount_type NOT IN ('percent', 'fixed', 'none')
UNION ALL
SELECT 'reports' AS table_name, CAST(id AS VARCHAR) AS row_key, 'enum' AS rule, 'period_type' AS "column" FROM reports WHERE period_type IS NOT NULL AND period_type NOT IN ('week', 'month', 'quarter', 'ad-hoc')
UNION ALL
SELECT 'leads' AS table_name, CAST(id AS VARCHAR) AS row_key, 'enum' AS rule, 'status' AS "column" FROM leads WHERE status IS NOT NULL AND status NOT IN ('new', 'qualified', 'won', 'lost')
UNION ALL
SELECT 'shop_sales' AS table_name, CAST(id AS VARCHAR) AS row_key, 'length' AS rule, 'promo_code' AS "column" FROM shop_sales WHERE length(promo_code) > 50
UNION ALL
SELECT 'shop_sales' AS table_name, CAST(id AS VARCHAR) AS row_key, 'length' AS rule, 'customer_phone_normalized' AS "column" FROM shop_sales WHERE length(customer_phone_normalized) > 20
UNION ALL
SELECT 'channels' AS table_name, CAST(id AS VARCHAR) AS row_key, 'length' AS rule, 'code' AS "column" FROM channels WHERE length(code) > 32
UNION ALL
SELECT 'channels' AS table_name, CAST(id AS VARCHAR) AS row_key, 'length' AS rule, 'name' AS "column" FROM channels WHERE length(name) > 100
UNION ALL
SELECT 'campaigns' AS table_name, CAST(id AS VARCHAR) AS row_key, 'length' AS rule, 'name' AS "column" FROM campaigns WHERE length(name) > 200
UNION ALL
SELECT 'campaigns' AS table_name, CAST(id AS VARCHAR) AS row_key, 'length' AS rule, 'promo_code' AS "column" FROM campaigns WHERE length(promo_code) > 50
UNION ALL
SELECT 'campaigns' AS table_name, CAST(id AS VARCHAR) AS row_key, 'length' AS rule, 'partner_name' AS "column" FROM campaigns WHERE length(partner_name) > 100
UNION ALL
SELECT 'campaign_daily' AS table_name, CAST(id AS VARCHAR) AS row_key, 'length' AS rule, 'source' AS "column" FROM campaign_daily WHERE length(source) > 40
UNION ALL
SELECT 'customer_attribution' AS table_name, CAST(phone_normalized AS VARCHAR) AS row_key, 'length' AS rule, 'phone_normalized' AS "column" FROM customer_attribution WHERE length(phone_normalized) > 20
UNION ALL
SELECT 'customer_attribution' AS table_name, CAST(phone_normalized AS VARCHAR) AS row_key, 'length' AS rule, 'first_promo_code' AS "column" FROM customer_attribution WHERE length(first_promo_code) > 50
UNION ALL
SELECT 'promo_codes' AS table_name, CAST(code AS VARCHAR) AS row_key, 'length' AS rule, 'code' AS "column" FROM promo_codes WHERE length(code) > 50
UNION ALL
SELECT 'reports' AS table_name, CAST(id AS VARCHAR) AS row_key, 'length' AS rule, 'period_label' AS "column" FROM reports WHERE length(period_label) > 50
UNION ALL
SELECT 'reports' AS table_name, CAST(id AS VARCHAR) AS row_key, 'length' AS rule, 'llm_model' AS "column" FROM reports WHERE length(llm_model) > 50
UNION ALL
SELECT 'leads' AS table_name, CAST(id AS VARCHAR) AS row_key, 'length' AS rule, 'name' AS "column" FROM leads WHERE length(name) > 200
UNION ALL
SELECT 'leads' AS table_name, CAST(id AS VARCHAR) AS row_key, 'length' AS rule, 'phone' AS "column" FROM leads WHERE length(phone) > 40
UNION ALL
SELECT 'leads' AS table_name, CAST(id AS VARCHAR) AS row_key, 'length' AS rule, 'source' AS "column" FROM leads WHERE length(source) > 160
UNION ALL
SELECT 'leads' AS table_name, CAST(id AS VARCHAR) AS row_key, 'length' AS rule, 'utm_source' AS "column" FROM leads WHERE length(utm_source) > 120
UNION ALL
SELECT 'leads' AS table_name, CAST(id AS VARCHAR) AS row_key, 'length' AS rule, 'utm_medium' AS "column" FROM leads WHERE length(utm_medium) > 120
UNION ALL
SELECT 'leads' AS table_name, CAST(id AS VARCHAR) AS row_key, 'length' AS rule, 'utm_campaign' AS "column" FROM leads WHERE length(utm_campaign) > 160
UNION ALL
SELECT 'leads' AS table_name, CAST(id AS VARCHAR) AS row_key, 'length' AS rule, 'utm_content' AS "column" FROM leads WHERE length(utm_content) > 160
UNION ALL
SELECT 'leads' AS table_name, CAST(id AS VARCHAR) AS row_key, 'length' AS rule, 'utm_term' AS "column" FROM leads WHERE length(utm_term) > 160
UNION ALL
SELECT 'leads' AS table_name, CAST(id AS VARCHAR) AS row_key, 'length' AS rule, 'channel_code' AS "column" FROM leads WHERE length(channel_code) > 32
UNION ALL
SELECT 'leads' AS table_name, CAST(id AS VARCHAR) AS row_key, 'length' AS rule, 'portions' AS "column" FROM leads WHERE length(portions) > 60
UNION ALL
SELECT 'leads' AS table_name, CAST(id AS VARCHAR) AS row_key, 'length' AS rule, 'external_id' AS "column" FROM leads WHERE length(external_id) > 80
UNION ALL
SELECT 'leads' AS table_name, CAST(id AS VARCHAR) AS row_key, 'length' AS rule, 'dedup_key' AS "column" FROM leads WHERE length(dedup_key) > 160
UNION ALL
SELECT 'shop_sales' AS table_name, CAST(id AS VARCHAR) AS row_key, 'precision' AS rule, 'amount' AS "column" FROM shop_sales WHERE amount IS NOT NULL AND (TRY_CAST(amount AS DECIMAL(14,2)) IS NULL OR TRY_CAST(amount AS DECIMAL(14,2)) <> amount)
UNION ALL
SELECT 'shop_sales' AS table_name, CAST(id AS VARCHAR) AS row_key, 'precision' AS rule, 'cost' AS "column" FROM shop_sales WHERE cost IS NOT NULL AND (TRY_CAST(cost AS DECIMAL(14,2)) IS NULL OR TRY_CAST(cost AS DECIMAL(14,2)) <> cost)
UNION ALL
SELECT 'shop_sales' AS table_name, CAST(id AS VARCHAR) AS row_key, 'precision' AS rule, 'gross_profit' AS "column" FROM shop_sales WHERE gross_profit IS NOT NULL AND (TRY_CAST(gross_profit AS DECIMAL(14,2)) IS NULL OR TRY_CAST(gross_profit AS DECIMAL(14,2)) <> gross_profit)
UNION ALL
SELECT 'shop_sales' AS table_name, CAST(id AS VARCHAR) AS row_key, 'precision' AS rule, 'quantity' AS "column" FROM shop_sales WHERE quantity IS NOT NULL AND (TRY_CAST(quantity AS DECIMAL(14,2)) IS NULL OR TRY_CAST(quantity AS DECIMAL(14,2)) <> quantity)
UNION ALL
SELECT 'campaigns' AS table_name, CAST(id AS VARCHAR) AS row_key, 'precision' AS rule, 'budget_planned' AS "column" FROM campaigns WHERE budget_planned IS NOT NULL AND (TRY_CAST(budget_planned AS DECIMAL(14,2)) IS NULL OR TRY_CAST(budget_planned AS DECIMAL(14,2)) <> budget_planned)
UNION ALL
SELECT 'campaign_daily' AS table_name, CAST(id AS VARCHAR) AS row_key, 'precision' AS rule, 'cost' AS "column" FROM campaign_daily WHERE cost IS NOT NULL AND (TRY_CAST(cost AS DECIMAL(14,2)) IS NULL OR TRY_CAST(cost AS DECIMAL(14,2)) <> cost)
UNION ALL
SELECT 'customer_attribution' AS table_name, CAST(phone_normalized AS VARCHAR) AS row_key, 'precision' AS rule, 'first_purchase_sum' AS "column" FROM customer_attribution WHERE first_purchase_sum IS NOT NULL AND (TRY_CAST(first_purchase_sum AS DECIMAL(14,2)) IS NULL OR TRY_CAST(first_purchase_sum AS DECIMAL(14,2)) <> first_purchase_sum)
UNION ALL
SELECT 'customer_attribution' AS table_name, CAST(phone_normalized AS VARCHAR) AS row_key, 'precision' AS rule, 'total_sum' AS "column" FROM customer_attribution WHERE total_sum IS NOT NULL AND (TRY_CAST(total_sum AS DECIMAL(14,2)) IS NULL OR TRY_CAST(total_sum AS DECIMAL(14,2)) <> total_sum)
UNION ALL
SELECT 'promo_codes' AS table_name, CAST(code AS VARCHAR) AS row_key, 'precision' AS rule, 'discount_value' AS "column" FROM promo_codes WHERE discount_value IS NOT NULL AND (TRY_CAST(discount_value AS DECIMAL(14,2)) IS NULL OR TRY_CAST(discount_value AS DECIMAL(14,2)) <> discount_value)
UNION ALL
SELECT 'leads' AS table_name, CAST(id AS VARCHAR) AS row_key, 'precision' AS rule, 'revenue' AS "column" FROM leads WHERE revenue IS NOT NULL AND (TRY_CAST(revenue AS DECIMAL(14,2)) IS NULL OR TRY_CAST(revenue AS DECIMAL(14,2)) <> revenue)
UNION ALL
SELECT 'shop_sales' AS table_name, CAST(id AS VARCHAR) AS row_key, 'unique' AS rule, 'id' AS "column" FROM shop_sales WHERE id IS NOT NULL AND (id) IN (SELECT id FROM shop_sales WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'channels' AS table_name, CAST(id AS VARCHAR) AS row_key, 'unique' AS rule, 'id' AS "column" FROM channels WHERE id IS NOT NULL AND (id) IN (SELECT id FROM channels WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'channels' AS table_name, CAST(id AS VARCHAR) AS row_key, 'unique' AS rule, 'code' AS "column" FROM channels WHERE code IS NOT NULL AND (code) IN (SELECT code FROM channels WHERE code IS NOT NULL GROUP BY code HAVING COUNT(*) > 1)
UNION ALL
SELECT 'campaigns' AS table_name, CAST(id AS VARCHAR) AS row_key, 'unique' AS rule, 'id' AS "column" FROM campaigns WHERE id IS NOT NULL AND (id) IN (SELECT id FROM campaigns WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'campaigns' AS table_name, CAST(id AS VARCHAR) AS row_key, 'unique' AS rule, 'promo_code' AS "column" FROM campaigns WHERE promo_code IS NOT NULL AND (promo_code) IN (SELECT promo_code FROM campaigns WHERE promo_code IS NOT NULL GROUP BY promo_code HAVING COUNT(*) > 1)
UNION ALL
SELECT 'campaign_daily' AS table_name, CAST(id AS VARCHAR) AS row_key, 'unique' AS rule, 'id' AS "column" FROM campaign_daily WHERE id IS NOT NULL AND (id) IN (SELECT id FROM campaign_daily WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'campaign_daily' AS table_name, CAST(id AS VARCHAR) AS row_key, 'unique' AS rule, 'campaign_id,date' AS "column" FROM campaign_daily WHERE campaign_id IS NOT NULL AND date IS NOT NULL AND (campaign_id, date) IN (SELECT campaign_id, date FROM campaign_daily WHERE campaign_id IS NOT NULL AND date IS NOT NULL GROUP BY campaign_id, date HAVING COUNT(*) > 1)
UNION ALL
SELECT 'customer_attribution' AS table_name, CAST(phone_normalized AS VARCHAR) AS row_key, 'unique' AS rule, 'phone_normalized' AS "column" FROM customer_attribution WHERE phone_normalized IS NOT NULL AND (phone_normalized) IN (SELECT phone_normalized FROM customer_attribution WHERE phone_normalized IS NOT NULL GROUP BY phone_normalized HAVING COUNT(*) > 1)
UNION ALL
SELECT 'promo_codes' AS table_name, CAST(code AS VARCHAR) AS row_key, 'unique' AS rule, 'code' AS "column" FROM promo_codes WHERE code IS NOT NULL AND (code) IN (SELECT code FROM promo_codes WHERE code IS NOT NULL GROUP BY code HAVING COUNT(*) > 1)
UNION ALL
SELECT 'reports' AS table_name, CAST(id AS VARCHAR) AS row_key, 'unique' AS rule, 'id' AS "column" FROM reports WHERE id IS NOT NULL AND (id) IN (SELECT id FROM reports WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'leads' AS table_name, CAST(id AS VARCHAR) AS row_key, 'unique' AS rule, 'id' AS "column" FROM leads WHERE id IS NOT NULL AND (id) IN (SELECT id FROM leads WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'leads' AS table_name, CAST(id AS VARCHAR) AS row_key, 'unique' AS rule, 'dedup_key' AS "column" FROM leads WHERE dedup_key IS NOT NULL AND (dedup_key) IN (SELECT dedup_key FROM leads WHERE dedup_key IS NOT NULL GROUP BY dedup_key HAVING COUNT(*) > 1)
UNION ALL
SELECT 'campaigns' AS table_name, CAST(id AS VARCHAR) AS row_key, 'reference' AS rule, 'channel_id' AS "column" FROM campaigns WHERE channel_id IS NOT NULL AND channel_id NOT IN (SELECT id FROM channels WHERE id IS NOT NULL)
UNION ALL
SELECT 'campaign_daily' AS table_name, CAST(id AS VARCHAR) AS row_key, 'reference' AS rule, 'campaign_id' AS "column" FROM campaign_daily WHERE campaign_id IS NOT NULL AND campaign_id NOT IN (SELECT id FROM campaigns WHERE id IS NOT NULL)
UNION ALL
SELECT 'promo_codes' AS table_name, CAST(code AS VARCHAR) AS row_key, 'reference' AS rule, 'campaign_id' AS "column" FROM promo_codes WHERE campaign_id IS NOT NULL AND campaign_id NOT IN (SELECT id FROM campaigns WHERE id IS NOT NULL)
UNION ALL
SELECT 'customer_attribution' AS table_name, CAST(phone_normalized AS VARCHAR) AS row_key, 'reference' AS rule, 'first_campaign_id' AS "column" FROM customer_attribution WHERE first_campaign_id IS NOT NULL AND first_campaign_id NOT IN (SELECT id FROM campaigns WHERE id IS NOT NULL)
