-- Most frequent value of each categorical input over the training split, ties to the smallest,
-- as of 2027-01-01 (DuckDB dialect).
WITH cf AS (
WITH t AS (
    SELECT customer_id, COUNT(*) AS transaction_count, SUM(amount) AS total_spent,
           SUM(amount)::DOUBLE / COUNT(*) AS avg_transaction_value,
           MAX(transaction_date) AS last_transaction_date, MIN(transaction_date) AS first_transaction_date,
           COUNT(DISTINCT product_id) AS unique_products_purchased
    FROM (SELECT DISTINCT * FROM billing_transactions) x GROUP BY customer_id
), s AS (
    SELECT customer_id, COUNT(*) AS ticket_count,
           COUNT(*) FILTER (WHERE priority = 'high') AS high_priority_tickets,
           SUM(resolution_time_hours)::DOUBLE / NULLIF(COUNT(resolution_time_hours), 0) AS avg_resolution_time
    FROM support_tickets GROUP BY customer_id
), u AS (
    SELECT customer_id, SUM(daily_usage_minutes)::DOUBLE / COUNT(daily_usage_minutes) AS avg_daily_usage,
           quantile_cont(daily_usage_minutes::DOUBLE, 0.5) AS median_usage,
           stddev_samp(daily_usage_minutes::DOUBLE) AS usage_variability,
           COUNT(DISTINCT date_trunc('month', usage_date)) AS active_months
    FROM product_usage WHERE usage_date >= DATE '2027-01-01' - INTERVAL 12 MONTH GROUP BY customer_id
), sd AS (
    SELECT s.customer_id, s.plan_id, s.monthly_fee,
           trunc((epoch_us(COALESCE(s.end_date, TIMESTAMP '2027-01-01')) - epoch_us(s.start_date)) / 86400000000.0) AS subscription_tenure_days,
           COUNT(h.change_date) AS plan_changes,
           CASE WHEN s.end_date IS NULL THEN 0 ELSE 1 END AS churn_status
    FROM subscriptions s LEFT JOIN subscription_history h ON s.customer_id = h.customer_id
    GROUP BY s.customer_id, s.plan_id, s.monthly_fee, s.start_date, s.end_date
)
SELECT c.customer_id, c.age, c.gender, c.city, c.state, c.country, c.join_date,
       CAST(trunc((epoch_us(TIMESTAMP '2027-01-01') - epoch_us(c.join_date)) / 86400000000.0) AS BIGINT) AS customer_tenure_days,
       CAST(t.transaction_count AS BIGINT) AS transaction_count,
       CAST(t.total_spent AS DECIMAL(20,2)) AS total_spent,
       t.avg_transaction_value,
       CAST(t.unique_products_purchased AS BIGINT) AS unique_products_purchased,
       t.last_transaction_date,
       CAST(trunc((epoch_us(TIMESTAMP '2027-01-01') - epoch_us(t.last_transaction_date)) / 86400000000.0) AS BIGINT) AS days_since_last_transaction,
       CAST(s.ticket_count AS BIGINT) AS ticket_count,
       CAST(s.high_priority_tickets AS BIGINT) AS high_priority_tickets,
       s.avg_resolution_time,
       u.avg_daily_usage, u.median_usage, u.usage_variability,
       CAST(u.active_months AS BIGINT) AS active_months,
       sd.plan_id, sd.monthly_fee,
       CAST(sd.subscription_tenure_days AS BIGINT) AS subscription_tenure_days,
       CAST(sd.plan_changes AS BIGINT) AS plan_changes,
       CAST(sd.churn_status AS INTEGER) AS churn_status,
       t.first_transaction_date
FROM customers c
LEFT JOIN t ON c.customer_id = t.customer_id
LEFT JOIN s ON c.customer_id = s.customer_id
LEFT JOIN u ON c.customer_id = u.customer_id
LEFT JOIN sd ON c.customer_id = sd.customer_id
WHERE c.join_date <= TIMESTAMP '2027-01-01' - INTERVAL 3 MONTH
), tf AS (
    SELECT customer_id, age, gender, city, state, country, transaction_count, total_spent, avg_transaction_value,
           unique_products_purchased, ticket_count, high_priority_tickets, avg_resolution_time, avg_daily_usage,
           median_usage, usage_variability, active_months, plan_id, monthly_fee, subscription_tenure_days,
           plan_changes, churn_status,
           CAST(floor((epoch_us(TIMESTAMP '2027-01-01') - epoch_us(join_date)) / 86400000000.0) AS BIGINT) AS customer_tenure_days,
       floor((epoch_us(TIMESTAMP '2027-01-01') - epoch_us(join_date)) / 86400000000.0) / 30.0 AS customer_tenure_months,
       floor((epoch_us(TIMESTAMP '2027-01-01') - epoch_us(join_date)) / 86400000000.0) / 365.0 AS customer_tenure_years,
       CAST(month(join_date) AS INTEGER) AS join_month,
       CAST(quarter(join_date) AS INTEGER) AS join_quarter,
       CAST(year(join_date) AS INTEGER) AS join_year,
       CAST(isodow(join_date) - 1 AS INTEGER) AS join_day_of_week,
       CAST(CASE WHEN isodow(join_date) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS join_is_weekend,
       CAST(floor((epoch_us(TIMESTAMP '2027-01-01') - epoch_us(last_transaction_date)) / 86400000000.0) AS BIGINT) AS days_since_last_transaction,
       floor((epoch_us(TIMESTAMP '2027-01-01') - epoch_us(last_transaction_date)) / 86400000000.0) / 30.0 AS months_since_last_transaction,
       transaction_count::DOUBLE / (CASE WHEN floor((epoch_us(last_transaction_date) - epoch_us(first_transaction_date)) / 86400000000.0) < 1 THEN 1
            ELSE floor((epoch_us(last_transaction_date) - epoch_us(first_transaction_date)) / 86400000000.0) END) AS transaction_frequency,
       subscription_tenure_days / 30.0 AS subscription_tenure_months,
       subscription_tenure_days / 365.0 AS subscription_tenure_years
    FROM cf
), lab AS (
    SELECT customer_id, CAST(MAX(churn_status) AS INTEGER) AS label FROM tf WHERE churn_status IS NOT NULL GROUP BY customer_id
), pos AS (
    SELECT customer_id, label,
           ROW_NUMBER() OVER (PARTITION BY label ORDER BY md5('42:' || CAST(customer_id AS VARCHAR)), customer_id) - 1 AS pos,
           COUNT(*) OVER (PARTITION BY label) AS n
    FROM lab
), cut AS (
    SELECT *, CAST(ceil(n * 0.2) AS BIGINT) AS n_test,
           CAST(ceil((n - ceil(n * 0.2)) * 0.25) AS BIGINT) AS n_val
    FROM pos
), train AS (
    SELECT tf.* FROM tf JOIN cut ON cut.customer_id = tf.customer_id
    WHERE tf.churn_status IS NOT NULL AND cut.pos >= cut.n_test + cut.n_val
), vals AS (
    SELECT 'gender' AS column_name, gender AS value FROM train
    UNION ALL
    SELECT 'city' AS column_name, city AS value FROM train
    UNION ALL
    SELECT 'state' AS column_name, state AS value FROM train
    UNION ALL
    SELECT 'country' AS column_name, country AS value FROM train
), counted AS (
    SELECT column_name, value, COUNT(*) AS n FROM vals WHERE value IS NOT NULL GROUP BY column_name, value
), modes AS (
    SELECT column_name, value AS fill_value FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY column_name ORDER BY n DESC, value COLLATE "binary" ASC) AS rn FROM counted
    ) x WHERE rn = 1
), names AS (
    SELECT 'gender' AS column_name
    UNION ALL
    SELECT 'city' AS column_name
    UNION ALL
    SELECT 'state' AS column_name
    UNION ALL
    SELECT 'country' AS column_name
)
SELECT names.column_name, modes.fill_value FROM names LEFT JOIN modes ON modes.column_name = names.column_name
