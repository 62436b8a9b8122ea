-- All four audits in one report (DuckDB dialect).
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
UNION ALL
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
UNION ALL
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
UNION ALL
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
