-- Text longer than its declared length, and feature usage that is not valid JSON (DuckDB dialect).
SELECT 'plans' AS table_name, 'plan_name' AS column_name, 'max_length' AS rule, CAST(COUNT(*) FILTER (WHERE length(plan_name) > 100) AS BIGINT) AS violations FROM plans
UNION ALL
SELECT 'products' AS table_name, 'product_name' AS column_name, 'max_length' AS rule, CAST(COUNT(*) FILTER (WHERE length(product_name) > 255) AS BIGINT) AS violations FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_category' AS column_name, 'max_length' AS rule, CAST(COUNT(*) FILTER (WHERE length(product_category) > 100) AS BIGINT) AS violations FROM products
UNION ALL
SELECT 'customers' AS table_name, 'first_name' AS column_name, 'max_length' AS rule, CAST(COUNT(*) FILTER (WHERE length(first_name) > 100) AS BIGINT) AS violations FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'last_name' AS column_name, 'max_length' AS rule, CAST(COUNT(*) FILTER (WHERE length(last_name) > 100) AS BIGINT) AS violations FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'email' AS column_name, 'max_length' AS rule, CAST(COUNT(*) FILTER (WHERE length(email) > 255) AS BIGINT) AS violations FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'phone' AS column_name, 'max_length' AS rule, CAST(COUNT(*) FILTER (WHERE length(phone) > 50) AS BIGINT) AS violations FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'gender' AS column_name, 'max_length' AS rule, CAST(COUNT(*) FILTER (WHERE length(gender) > 20) AS BIGINT) AS violations FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'city' AS column_name, 'max_length' AS rule, CAST(COUNT(*) FILTER (WHERE length(city) > 100) AS BIGINT) AS violations FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'state' AS column_name, 'max_length' AS rule, CAST(COUNT(*) FILTER (WHERE length(state) > 100) AS BIGINT) AS violations FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'country' AS column_name, 'max_length' AS rule, CAST(COUNT(*) FILTER (WHERE length(country) > 100) AS BIGINT) AS violations FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'postal_code' AS column_name, 'max_length' AS rule, CAST(COUNT(*) FILTER (WHERE length(postal_code) > 20) AS BIGINT) AS violations FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'referral_source' AS column_name, 'max_length' AS rule, CAST(COUNT(*) FILTER (WHERE length(referral_source) > 100) AS BIGINT) AS violations FROM customers
UNION ALL
SELECT 'subscriptions' AS table_name, 'status' AS column_name, 'max_length' AS rule, CAST(COUNT(*) FILTER (WHERE length(status) > 50) AS BIGINT) AS violations FROM subscriptions
UNION ALL
SELECT 'subscriptions' AS table_name, 'payment_method' AS column_name, 'max_length' AS rule, CAST(COUNT(*) FILTER (WHERE length(payment_method) > 50) AS BIGINT) AS violations FROM subscriptions
UNION ALL
SELECT 'subscription_history' AS table_name, 'change_type' AS column_name, 'max_length' AS rule, CAST(COUNT(*) FILTER (WHERE length(change_type) > 50) AS BIGINT) AS violations FROM subscription_history
UNION ALL
SELECT 'billing_transactions' AS table_name, 'payment_method' AS column_name, 'max_length' AS rule, CAST(COUNT(*) FILTER (WHERE length(payment_method) > 50) AS BIGINT) AS violations FROM billing_transactions
UNION ALL
SELECT 'billing_transactions' AS table_name, 'payment_status' AS column_name, 'max_length' AS rule, CAST(COUNT(*) FILTER (WHERE length(payment_status) > 50) AS BIGINT) AS violations FROM billing_transactions
UNION ALL
SELECT 'billing_transactions' AS table_name, 'transaction_type' AS column_name, 'max_length' AS rule, CAST(COUNT(*) FILTER (WHERE length(transaction_type) > 50) AS BIGINT) AS violations FROM billing_transactions
UNION ALL
SELECT 'billing_transactions' AS table_name, 'currency' AS column_name, 'max_length' AS rule, CAST(COUNT(*) FILTER (WHERE length(currency) > 10) AS BIGINT) AS violations FROM billing_transactions
UNION ALL
SELECT 'support_tickets' AS table_name, 'subject' AS column_name, 'max_length' AS rule, CAST(COUNT(*) FILTER (WHERE length(subject) > 255) AS BIGINT) AS violations FROM support_tickets
UNION ALL
SELECT 'support_tickets' AS table_name, 'category' AS column_name, 'max_length' AS rule, CAST(COUNT(*) FILTER (WHERE length(category) > 100) AS BIGINT) AS violations FROM support_tickets
UNION ALL
SELECT 'support_tickets' AS table_name, 'priority' AS column_name, 'max_length' AS rule, CAST(COUNT(*) FILTER (WHERE length(priority) > 50) AS BIGINT) AS violations FROM support_tickets
UNION ALL
SELECT 'support_tickets' AS table_name, 'status' AS column_name, 'max_length' AS rule, CAST(COUNT(*) FILTER (WHERE length(status) > 50) AS BIGINT) AS violations FROM support_tickets
UNION ALL
SELECT 'product_usage' AS table_name, 'device_type' AS column_name, 'max_length' AS rule, CAST(COUNT(*) FILTER (WHERE length(device_type) > 100) AS BIGINT) AS violations FROM product_usage
UNION ALL
SELECT 'product_usage' AS table_name, 'os_type' AS column_name, 'max_length' AS rule, CAST(COUNT(*) FILTER (WHERE length(os_type) > 100) AS BIGINT) AS violations FROM product_usage
UNION ALL
SELECT 'product_usage' AS table_name, 'browser_type' AS column_name, 'max_length' AS rule, CAST(COUNT(*) FILTER (WHERE length(browser_type) > 100) AS BIGINT) AS violations FROM product_usage
UNION ALL
SELECT 'product_usage' AS table_name, 'feature_usage' AS column_name, 'json' AS rule, CAST(COUNT(*) FILTER (WHERE feature_usage IS NOT NULL AND NOT json_valid(feature_usage)) AS BIGINT) AS violations FROM product_usage
