-- Child rows whose non-null foreign key matches no parent key (DuckDB dialect).
SELECT 'subscriptions' AS table_name, 'customer_id' AS column_name, 'foreign_key' AS rule, CAST(COUNT(*) FILTER (WHERE c.customer_id IS NOT NULL AND c.customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)) AS BIGINT) AS violations FROM subscriptions c
UNION ALL
SELECT 'subscriptions' AS table_name, 'plan_id' AS column_name, 'foreign_key' AS rule, CAST(COUNT(*) FILTER (WHERE c.plan_id IS NOT NULL AND c.plan_id NOT IN (SELECT plan_id FROM plans WHERE plan_id IS NOT NULL)) AS BIGINT) AS violations FROM subscriptions c
UNION ALL
SELECT 'subscription_history' AS table_name, 'subscription_id' AS column_name, 'foreign_key' AS rule, CAST(COUNT(*) FILTER (WHERE c.subscription_id IS NOT NULL AND c.subscription_id NOT IN (SELECT subscription_id FROM subscriptions WHERE subscription_id IS NOT NULL)) AS BIGINT) AS violations FROM subscription_history c
UNION ALL
SELECT 'subscription_history' AS table_name, 'customer_id' AS column_name, 'foreign_key' AS rule, CAST(COUNT(*) FILTER (WHERE c.customer_id IS NOT NULL AND c.customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)) AS BIGINT) AS violations FROM subscription_history c
UNION ALL
SELECT 'subscription_history' AS table_name, 'old_plan_id' AS column_name, 'foreign_key' AS rule, CAST(COUNT(*) FILTER (WHERE c.old_plan_id IS NOT NULL AND c.old_plan_id NOT IN (SELECT plan_id FROM plans WHERE plan_id IS NOT NULL)) AS BIGINT) AS violations FROM subscription_history c
UNION ALL
SELECT 'subscription_history' AS table_name, 'new_plan_id' AS column_name, 'foreign_key' AS rule, CAST(COUNT(*) FILTER (WHERE c.new_plan_id IS NOT NULL AND c.new_plan_id NOT IN (SELECT plan_id FROM plans WHERE plan_id IS NOT NULL)) AS BIGINT) AS violations FROM subscription_history c
UNION ALL
SELECT 'billing_transactions' AS table_name, 'customer_id' AS column_name, 'foreign_key' AS rule, CAST(COUNT(*) FILTER (WHERE c.customer_id IS NOT NULL AND c.customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)) AS BIGINT) AS violations FROM billing_transactions c
UNION ALL
SELECT 'billing_transactions' AS table_name, 'subscription_id' AS column_name, 'foreign_key' AS rule, CAST(COUNT(*) FILTER (WHERE c.subscription_id IS NOT NULL AND c.subscription_id NOT IN (SELECT subscription_id FROM subscriptions WHERE subscription_id IS NOT NULL)) AS BIGINT) AS violations FROM billing_transactions c
UNION ALL
SELECT 'billing_transactions' AS table_name, 'product_id' AS column_name, 'foreign_key' AS rule, CAST(COUNT(*) FILTER (WHERE c.product_id IS NOT NULL AND c.product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)) AS BIGINT) AS violations FROM billing_transactions c
UNION ALL
SELECT 'transaction_items' AS table_name, 'transaction_id' AS column_name, 'foreign_key' AS rule, CAST(COUNT(*) FILTER (WHERE c.transaction_id IS NOT NULL AND c.transaction_id NOT IN (SELECT transaction_id FROM billing_transactions WHERE transaction_id IS NOT NULL)) AS BIGINT) AS violations FROM transaction_items c
UNION ALL
SELECT 'transaction_items' AS table_name, 'product_id' AS column_name, 'foreign_key' AS rule, CAST(COUNT(*) FILTER (WHERE c.product_id IS NOT NULL AND c.product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)) AS BIGINT) AS violations FROM transaction_items c
UNION ALL
SELECT 'support_tickets' AS table_name, 'customer_id' AS column_name, 'foreign_key' AS rule, CAST(COUNT(*) FILTER (WHERE c.customer_id IS NOT NULL AND c.customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)) AS BIGINT) AS violations FROM support_tickets c
UNION ALL
SELECT 'product_usage' AS table_name, 'customer_id' AS column_name, 'foreign_key' AS rule, CAST(COUNT(*) FILTER (WHERE c.customer_id IS NOT NULL AND c.customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)) AS BIGINT) AS violations FROM product_usage c
UNION ALL
SELECT 'product_usage' AS table_name, 'subscription_id' AS column_name, 'foreign_key' AS rule, CAST(COUNT(*) FILTER (WHERE c.subscription_id IS NOT NULL AND c.subscription_id NOT IN (SELECT subscription_id FROM subscriptions WHERE subscription_id IS NOT NULL)) AS BIGINT) AS violations FROM product_usage c
