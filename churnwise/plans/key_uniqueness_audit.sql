-- Primary keys and unique columns: distinct non-null values found in two or more rows (DuckDB dialect).
SELECT 'plans' AS table_name, 'plan_id' AS column_name, 'primary_key' AS rule, CAST((SELECT COUNT(*) FROM (SELECT plan_id FROM plans WHERE plan_id IS NOT NULL GROUP BY plan_id HAVING COUNT(*) > 1)) AS BIGINT) AS violations
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS column_name, 'primary_key' AS rule, CAST((SELECT COUNT(*) FROM (SELECT product_id FROM products WHERE product_id IS NOT NULL GROUP BY product_id HAVING COUNT(*) > 1)) AS BIGINT) AS violations
UNION ALL
SELECT 'customers' AS table_name, 'customer_id' AS column_name, 'primary_key' AS rule, CAST((SELECT COUNT(*) FROM (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING COUNT(*) > 1)) AS BIGINT) AS violations
UNION ALL
SELECT 'customers' AS table_name, 'email' AS column_name, 'unique' AS rule, CAST((SELECT COUNT(*) FROM (SELECT email FROM customers WHERE email IS NOT NULL GROUP BY email HAVING COUNT(*) > 1)) AS BIGINT) AS violations
UNION ALL
SELECT 'subscriptions' AS table_name, 'subscription_id' AS column_name, 'primary_key' AS rule, CAST((SELECT COUNT(*) FROM (SELECT subscription_id FROM subscriptions WHERE subscription_id IS NOT NULL GROUP BY subscription_id HAVING COUNT(*) > 1)) AS BIGINT) AS violations
UNION ALL
SELECT 'subscription_history' AS table_name, 'history_id' AS column_name, 'primary_key' AS rule, CAST((SELECT COUNT(*) FROM (SELECT history_id FROM subscription_history WHERE history_id IS NOT NULL GROUP BY history_id HAVING COUNT(*) > 1)) AS BIGINT) AS violations
UNION ALL
SELECT 'billing_transactions' AS table_name, 'transaction_id' AS column_name, 'primary_key' AS rule, CAST((SELECT COUNT(*) FROM (SELECT transaction_id FROM billing_transactions WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING COUNT(*) > 1)) AS BIGINT) AS violations
UNION ALL
SELECT 'transaction_items' AS table_name, 'item_id' AS column_name, 'primary_key' AS rule, CAST((SELECT COUNT(*) FROM (SELECT item_id FROM transaction_items WHERE item_id IS NOT NULL GROUP BY item_id HAVING COUNT(*) > 1)) AS BIGINT) AS violations
UNION ALL
SELECT 'support_tickets' AS table_name, 'ticket_id' AS column_name, 'primary_key' AS rule, CAST((SELECT COUNT(*) FROM (SELECT ticket_id FROM support_tickets WHERE ticket_id IS NOT NULL GROUP BY ticket_id HAVING COUNT(*) > 1)) AS BIGINT) AS violations
UNION ALL
SELECT 'product_usage' AS table_name, 'usage_id' AS column_name, 'primary_key' AS rule, CAST((SELECT COUNT(*) FROM (SELECT usage_id FROM product_usage WHERE usage_id IS NOT NULL GROUP BY usage_id HAVING COUNT(*) > 1)) AS BIGINT) AS violations
