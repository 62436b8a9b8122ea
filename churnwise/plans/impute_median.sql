-- Median fill values of the numeric model inputs over the training split, as of 2027-01-01 (DuckDB dialect).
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
), tfr AS (
    SELECT *,
       total_spent::DOUBLE / (CASE WHEN transaction_count < 1 THEN 1 ELSE transaction_count END) AS avg_transaction_amount,
       total_spent::DOUBLE / (CASE WHEN customer_tenure_days < 1 THEN 1 ELSE customer_tenure_days END) AS daily_spend,
       total_spent::DOUBLE / (CASE WHEN customer_tenure_days < 1 THEN 1 ELSE customer_tenure_days END) * 30 AS monthly_spend,
       total_spent::DOUBLE / (CASE WHEN customer_tenure_days < 1 THEN 1 ELSE customer_tenure_days END) * 365 AS annual_spend,
       avg_daily_usage / (CASE WHEN median_usage < 1 THEN 1 ELSE median_usage END) AS usage_skew_ratio,
       ticket_count::DOUBLE / (CASE WHEN customer_tenure_months < 1 THEN 1 ELSE customer_tenure_months END) AS tickets_per_month,
       high_priority_tickets::DOUBLE / (CASE WHEN ticket_count < 1 THEN 1 ELSE ticket_count END) AS high_priority_ticket_ratio
    FROM tf
), train AS (
    SELECT tfr.* FROM tfr JOIN cut ON cut.customer_id = tfr.customer_id
    WHERE tfr.churn_status IS NOT NULL AND cut.pos >= cut.n_test + cut.n_val
), fills AS (
    SELECT 0 AS ord, 'age' AS column_name, quantile_cont(age::DOUBLE, 0.5) AS fill_value FROM train
    UNION ALL
    SELECT 1 AS ord, 'customer_tenure_days' AS column_name, quantile_cont(customer_tenure_days::DOUBLE, 0.5) AS fill_value FROM train
    UNION ALL
    SELECT 2 AS ord, 'transaction_count' AS column_name, quantile_cont(transaction_count::DOUBLE, 0.5) AS fill_value FROM train
    UNION ALL
    SELECT 3 AS ord, 'total_spent' AS column_name, quantile_cont(total_spent::DOUBLE, 0.5) AS fill_value FROM train
    UNION ALL
    SELECT 4 AS ord, 'avg_transaction_value' AS column_name, quantile_cont(avg_transaction_value::DOUBLE, 0.5) AS fill_value FROM train
    UNION ALL
    SELECT 5 AS ord, 'unique_products_purchased' AS column_name, quantile_cont(unique_products_purchased::DOUBLE, 0.5) AS fill_value FROM train
    UNION ALL
    SELECT 6 AS ord, 'days_since_last_transaction' AS column_name, quantile_cont(days_since_last_transaction::DOUBLE, 0.5) AS fill_value FROM train
    UNION ALL
    SELECT 7 AS ord, 'ticket_count' AS column_name, quantile_cont(ticket_count::DOUBLE, 0.5) AS fill_value FROM train
    UNION ALL
    SELECT 8 AS ord, 'high_priority_tickets' AS column_name, quantile_cont(high_priority_tickets::DOUBLE, 0.5) AS fill_value FROM train
    UNION ALL
    SELECT 9 AS ord, 'avg_resolution_time' AS column_name, quantile_cont(avg_resolution_time::DOUBLE, 0.5) AS fill_value FROM train
    UNION ALL
    SELECT 10 AS ord, 'avg_daily_usage' AS column_name, quantile_cont(avg_daily_usage::DOUBLE, 0.5) AS fill_value FROM train
    UNION ALL
    SELECT 11 AS ord, 'median_usage' AS column_name, quantile_cont(median_usage::DOUBLE, 0.5) AS fill_value FROM train
    UNION ALL
    SELECT 12 AS ord, 'usage_variability' AS column_name, quantile_cont(usage_variability::DOUBLE, 0.5) AS fill_value FROM train
    UNION ALL
    SELECT 13 AS ord, 'active_months' AS column_name, quantile_cont(active_months::DOUBLE, 0.5) AS fill_value FROM train
    UNION ALL
    SELECT 14 AS ord, 'plan_id' AS column_name, quantile_cont(plan_id::DOUBLE, 0.5) AS fill_value FROM train
    UNION ALL
    SELECT 15 AS ord, 'monthly_fee' AS column_name, quantile_cont(monthly_fee::DOUBLE, 0.5) AS fill_value FROM train
    UNION ALL
    SELECT 16 AS ord, 'subscription_tenure_days' AS column_name, quantile_cont(subscription_tenure_days::DOUBLE, 0.5) AS fill_value FROM train
    UNION ALL
    SELECT 17 AS ord, 'plan_changes' AS column_name, quantile_cont(plan_changes::DOUBLE, 0.5) AS fill_value FROM train
    UNION ALL
    SELECT 18 AS ord, 'customer_tenure_months' AS column_name, quantile_cont(customer_tenure_months::DOUBLE, 0.5) AS fill_value FROM train
    UNION ALL
    SELECT 19 AS ord, 'customer_tenure_years' AS column_name, quantile_cont(customer_tenure_years::DOUBLE, 0.5) AS fill_value FROM train
    UNION ALL
    SELECT 20 AS ord, 'join_month' AS column_name, quantile_cont(join_month::DOUBLE, 0.5) AS fill_value FROM train
    UNION ALL
    SELECT 21 AS ord, 'join_quarter' AS column_name, quantile_cont(join_quarter::DOUBLE, 0.5) AS fill_value FROM train
    UNION ALL
    SELECT 22 AS ord, 'join_year' AS column_name, quantile_cont(join_year::DOUBLE, 0.5) AS fill_value FROM train
    UNION ALL
    SELECT 23 AS ord, 'join_day_of_week' AS column_name, quantile_cont(join_day_of_week::DOUBLE, 0.5) AS fill_value FROM train
    UNION ALL
    SELECT 24 AS ord, 'join_is_weekend' AS column_name, quantile_cont(join_is_weekend::DOUBLE, 0.5) AS fill_value FROM train
    UNION ALL
    SELECT 25 AS ord, 'months_since_last_transaction' AS column_name, quantile_cont(months_since_last_transaction::DOUBLE, 0.5) AS fill_value FROM train
    UNION ALL
    SELECT 26 AS ord, 'transaction_frequency' AS column_name, quantile_cont(transaction_frequency::DOUBLE, 0.5) AS fill_value FROM train
    UNION ALL
    SELECT 27 AS ord, 'subscription_tenure_months' AS column_name, quantile_cont(subscription_tenure_months::DOUBLE, 0.5) AS fill_value FROM train
    UNION ALL
    SELECT 28 AS ord, 'subscription_tenure_years' AS column_name, quantile_cont(subscription_tenure_years::DOUBLE, 0.5) AS fill_value FROM train
    UNION ALL
    SELECT 29 AS ord, 'avg_transaction_amount' AS column_name, quantile_cont(avg_transaction_amount::DOUBLE, 0.5) AS fill_value FROM train
    UNION ALL
    SELECT 30 AS ord, 'daily_spend' AS column_name, quantile_cont(daily_spend::DOUBLE, 0.5) AS fill_value FROM train
    UNION ALL
    SELECT 31 AS ord, 'monthly_spend' AS column_name, quantile_cont(monthly_spend::DOUBLE, 0.5) AS fill_value FROM train
    UNION ALL
    SELECT 32 AS ord, 'annual_spend' AS column_name, quantile_cont(annual_spend::DOUBLE, 0.5) AS fill_value FROM train
    UNION ALL
    SELECT 33 AS ord, 'usage_skew_ratio' AS column_name, quantile_cont(usage_skew_ratio::DOUBLE, 0.5) AS fill_value FROM train
    UNION ALL
    SELECT 34 AS ord, 'tickets_per_month' AS column_name, quantile_cont(tickets_per_month::DOUBLE, 0.5) AS fill_value FROM train
    UNION ALL
    SELECT 35 AS ord, 'high_priority_ticket_ratio' AS column_name, quantile_cont(high_priority_ticket_ratio::DOUBLE, 0.5) AS fill_value FROM train
)
SELECT column_name, fill_value, fill_value IS NULL AS dropped FROM fills
