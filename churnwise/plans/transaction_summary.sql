-- Spend measures per customer; exact re-delivered copies count once (DuckDB dialect).
SELECT customer_id,
       CAST(COUNT(*) AS BIGINT) AS transaction_count,
       CAST(SUM(amount) AS DECIMAL(20,2)) AS total_spent,
       SUM(amount)::DOUBLE / COUNT(*) AS avg_transaction_value,
       MIN(transaction_date) AS first_transaction_date,
       MAX(transaction_date) AS last_transaction_date,
       CAST(COUNT(DISTINCT product_id) AS BIGINT) AS unique_products_purchased
FROM (SELECT DISTINCT * FROM billing_transactions) t
GROUP BY customer_id
