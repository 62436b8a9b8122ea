-- Nulls in every column declared NOT NULL (DuckDB dialect).
SELECT 'plans' AS table_name, 'plan_id' AS column_name, 'not_null' AS rule, CAST(COUNT(*) FILTER (WHERE plan_id IS NULL) AS BIGINT) AS violations FROM plans
UNION ALL
SELECT 'plans' AS table_name, 'plan_name' AS column_name, 'not_null' AS rule, CAST(COUNT(*) FILTER (WHERE plan_name IS NULL) AS BIGINT) AS violations FROM plans
UNION ALL
SELECT 'plans' AS table_name, 'monthly_fee' AS column_name, 'not_null' AS rule, CAST(COUNT(*) FILTER (WHERE monthly_fee IS NULL) AS BIGINT) AS violations FROM plans
UNION ALL
SELECT 'plans' AS table_name, 'billing_cycle' AS column_name, 'not_null' AS rule, CAST(COUNT(*) FILTER (WHERE billing_cycle IS NULL) AS BIGINT) AS violations FROM plans
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS column_name, 'not_null' AS rule, CAST(COUNT(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS violations FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_name' AS column_name, 'not_null' AS rule, CAST(COUNT(*) FILTER (WHERE product_name IS NULL) AS BIGINT) AS violations FROM products
UNION ALL
SELECT 'products' AS table_name, 'price' AS column_name, 'not_null' AS rule, CAST(COUNT(*) FILTER (WHERE price IS NULL) AS BIGINT) AS violations FROM products
UNION ALL
SELECT 'customers' AS table_name, 'customer_id' AS column_name, 'not_null' AS rule, CAST(COUNT(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS violations FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'first_name' AS column_name, 'not_null' AS rule, CAST(COUNT(*) FILTER (WHERE first_name IS NULL) AS BIGINT) AS violations FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'last_name' AS column_name, 'not_null' AS rule, CAST(COUNT(*) FILTER (WHERE last_name IS NULL) AS BIGINT) AS violations FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'email' AS column_name, 'not_null' AS rule, CAST(COUNT(*) FILTER (WHERE email IS NULL) AS BIGINT) AS violations FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'join_date' AS column_name, 'not_null' AS rule, CAST(COUNT(*) FILTER (WHERE join_date IS NULL) AS BIGINT) AS violations FROM customers
UNION ALL
SELECT 'subscriptions' AS table_name, 'subscription_id' AS column_name, 'not_null' AS rule, CAST(COUNT(*) FILTER (WHERE subscription_id IS NULL) AS BIGINT) AS violations FROM subscriptions
UNION ALL
SELECT 'subscriptions' AS table_name, 'customer_id' AS column_name, 'not_null' AS rule, CAST(COUNT(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS violations FROM subscriptions
UNION ALL
SELECT 'subscriptions' AS table_name, 'plan_id' AS column_name, 'not_null' AS rule, CAST(COUNT(*) FILTER (WHERE plan_id IS NULL) AS BIGINT) AS violations FROM subscriptions
UNION ALL
SELECT 'subscriptions' AS table_name, 'start_date' AS column_name, 'not_null' AS rule, CAST(COUNT(*) FILTER (WHERE start_date IS NULL) AS BIGINT) AS violations FROM subscriptions
UNION ALL
SELECT 'subscriptions' AS table_name, 'status' AS column_name, 'not_null' AS rule, CAST(COUNT(*) FILTER (WHERE status IS NULL) AS BIGINT) AS violations FROM subscriptions
UNION ALL
SELECT 'subscriptions' AS table_name, 'monthly_fee' AS column_name, 'not_null' AS rule, CAST(COUNT(*) FILTER (WHERE monthly_fee IS NULL) AS BIGINT) AS violations FROM subscriptions
UNION ALL
SELECT 'subscriptions' AS table_name, 'billing_cycle' AS column_name, 'not_null' AS rule, CAST(COUNT(*) FILTER (WHERE billing_cycle IS NULL) AS BIGINT) AS violations FROM subscriptions
UNION ALL
SELECT 'subscription_history' AS table_name, 'history_id' AS column_name, 'not_null' AS rule, CAST(COUNT(*) FILTER (WHERE history_id IS NULL) AS BIGINT) AS violations FROM subscription_history
UNION ALL
SELECT 'subscription_history' AS table_name, 'subscription_id' AS column_name, 'not_null' AS rule, CAST(COUNT(*) FILTER (WHERE subscription_id IS NULL) AS BIGINT) AS violations FROM subscription_history
UNION ALL
SELECT 'subscription_history' AS table_name, 'customer_id' AS column_name, 'not_null' AS rule, CAST(COUNT(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS violations FROM subscription_history
UNION ALL
SELECT 'subscription_history' AS table_name, 'change_date' AS column_name, 'not_null' AS rule, CAST(COUNT(*) FILTER (WHERE change_date IS NULL) AS BIGINT) AS violations FROM subscription_history
UNION ALL
SELECT 'subscription_history' AS table_name, 'change_type' AS column_name, 'not_null' AS rule, CAST(COUNT(*) FILTER (WHERE change_type IS NULL) AS BIGINT) AS violations FROM subscription_history
UNION ALL
SELECT 'billing_transactions' AS table_name, 'transaction_id' AS column_name, 'not_null' AS rule, CAST(COUNT(*) FILTER (WHERE transaction_id IS NULL) AS BIGINT) AS violations FROM billing_transactions
UNION ALL
SELECT 'billing_transactions' AS table_name, 'customer_id' AS column_name, 'not_null' AS rule, CAST(COUNT(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS violations FROM billing_transactions
UNION ALL
SELECT 'billing_transactions' AS table_name, 'transaction_date' AS column_name, 'not_null' AS rule, CAST(COUNT(*) FILTER (WHERE transaction_date IS NULL) AS BIGINT) AS violations FROM billing_transactions
UNION ALL
SELECT 'billing_transactions' AS table_name, 'amount' AS column_name, 'not_null' AS rule, CAST(COUNT(*) FILTER (WHERE amount IS NULL) AS BIGINT) AS violations FROM billing_transactions
UNION ALL
SELECT 'billing_transactions' AS table_name, 'payment_status' AS column_name, 'not_null' AS rule, CAST(COUNT(*) FILTER (WHERE payment_status IS NULL) AS BIGINT) AS violations FROM billing_transactions
UNION ALL
SELECT 'billing_transactions' AS table_name, 'transaction_type' AS column_name, 'not_null' AS rule, CAST(COUNT(*) FILTER (WHERE transaction_type IS NULL) AS BIGINT) AS violations FROM billing_transactions
UNION ALL
SELECT 'transaction_items' AS table_name, 'item_id' AS column_name, 'not_null' AS rule, CAST(COUNT(*) FILTER (WHERE item_id IS NULL) AS BIGINT) AS violations FROM transaction_items
UNION ALL
SELECT 'transaction_items' AS table_name, 'transaction_id' AS column_name, 'not_null' AS rule, CAST(COUNT(*) FILTER (WHERE transaction_id IS NULL) AS BIGINT) AS violations FROM transaction_items
UNION ALL
SELECT 'transaction_items' AS table_name, 'product_id' AS column_name, 'not_null' AS rule, CAST(COUNT(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS violations FROM transaction_items
UNION ALL
SELECT 'transaction_items' AS table_name, 'quantity' AS column_name, 'not_null' AS rule, CAST(COUNT(*) FILTER (WHERE quantity IS NULL) AS BIGINT) AS violations FROM transaction_items
UNION ALL
SELECT 'transaction_items' AS table_name, 'unit_price' AS column_name, 'not_null' AS rule, CAST(COUNT(*) FILTER (WHERE unit_price IS NULL) AS BIGINT) AS violations FROM transaction_items
UNION ALL
SELECT 'transaction_items' AS table_name, 'total_price' AS column_name, 'not_null' AS rule, CAST(COUNT(*) FILTER (WHERE total_price IS NULL) AS BIGINT) AS violations FROM transaction_items
UNION ALL
SELECT 'support_tickets' AS table_name, 'ticket_id' AS column_name, 'not_null' AS rule, CAST(COUNT(*) FILTER (WHERE ticket_id IS NULL) AS BIGINT) AS violations FROM support_tickets
UNION ALL
SELECT 'support_tickets' AS table_name, 'customer_id' AS column_name, 'not_null' AS rule, CAST(COUNT(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS violations FROM support_tickets
UNION ALL
SELECT 'support_tickets' AS table_name, 'subject' AS column_name, 'not_null' AS rule, CAST(COUNT(*) FILTER (WHERE subject IS NULL) AS BIGINT) AS violations FROM support_tickets
UNION ALL
SELECT 'product_usage' AS table_name, 'usage_id' AS column_name, 'not_null' AS rule, CAST(COUNT(*) FILTER (WHERE usage_id IS NULL) AS BIGINT) AS violations FROM product_usage
UNION ALL
SELECT 'product_usage' AS table_name, 'customer_id' AS column_name, 'not_null' AS rule, CAST(COUNT(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS violations FROM product_usage
UNION ALL
SELECT 'product_usage' AS table_name, 'usage_date' AS column_name, 'not_null' AS rule, CAST(COUNT(*) FILTER (WHERE usage_date IS NULL) AS BIGINT) AS violations FROM product_usage
UNION ALL
SELECT 'product_usage' AS table_name, 'daily_usage_minutes' AS column_name, 'not_null' AS rule, CAST(COUNT(*) FILTER (WHERE daily_usage_minutes IS NULL) AS BIGINT) AS violations FROM product_usage
