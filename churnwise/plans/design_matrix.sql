-- Every labelled row with its split, label and feature vector: median-filled, standardised numeric
-- inputs in column order, then one-hot slots of gender, city, state and country, all fitted on the
-- training split, as of 2027-01-01 (DuckDB dialect).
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
), scaled AS (
    SELECT 'age' AS column_name, AVG(COALESCE(age::DOUBLE, (SELECT fill_value FROM fills WHERE column_name = 'age'))) AS mean,
           stddev_pop(COALESCE(age::DOUBLE, (SELECT fill_value FROM fills WHERE column_name = 'age'))) AS sd,
           (SELECT fill_value FROM fills WHERE column_name = 'age') AS fill FROM train
    UNION ALL
    SELECT 'customer_tenure_days' AS column_name, AVG(COALESCE(customer_tenure_days::DOUBLE, (SELECT fill_value FROM fills WHERE column_name = 'customer_tenure_days'))) AS mean,
           stddev_pop(COALESCE(customer_tenure_days::DOUBLE, (SELECT fill_value FROM fills WHERE column_name = 'customer_tenure_days'))) AS sd,
           (SELECT fill_value FROM fills WHERE column_name = 'customer_tenure_days') AS fill FROM train
    UNION ALL
    SELECT 'transaction_count' AS column_name, AVG(COALESCE(transaction_count::DOUBLE, (SELECT fill_value FROM fills WHERE column_name = 'transaction_count'))) AS mean,
           stddev_pop(COALESCE(transaction_count::DOUBLE, (SELECT fill_value FROM fills WHERE column_name = 'transaction_count'))) AS sd,
           (SELECT fill_value FROM fills WHERE column_name = 'transaction_count') AS fill FROM train
    UNION ALL
    SELECT 'total_spent' AS column_name, AVG(COALESCE(total_spent::DOUBLE, (SELECT fill_value FROM fills WHERE column_name = 'total_spent'))) AS mean,
           stddev_pop(COALESCE(total_spent::DOUBLE, (SELECT fill_value FROM fills WHERE column_name = 'total_spent'))) AS sd,
           (SELECT fill_value FROM fills WHERE column_name = 'total_spent') AS fill FROM train
    UNION ALL
    SELECT 'avg_transaction_value' AS column_name, AVG(COALESCE(avg_transaction_value::DOUBLE, (SELECT fill_value FROM fills WHERE column_name = 'avg_transaction_value'))) AS mean,
           stddev_pop(COALESCE(avg_transaction_value::DOUBLE, (SELECT fill_value FROM fills WHERE column_name = 'avg_transaction_value'))) AS sd,
           (SELECT fill_value FROM fills WHERE column_name = 'avg_transaction_value') AS fill FROM train
    UNION ALL
    SELECT 'unique_products_purchased' AS column_name, AVG(COALESCE(unique_products_purchased::DOUBLE, (SELECT fill_value FROM fills WHERE column_name = 'unique_products_purchased'))) AS mean,
           stddev_pop(COALESCE(unique_products_purchased::DOUBLE, (SELECT fill_value FROM fills WHERE column_name = 'unique_products_purchased'))) AS sd,
           (SELECT fill_value FROM fills WHERE column_name = 'unique_products_purchased') AS fill FROM train
    UNION ALL
    SELECT 'days_since_last_transaction' AS column_name, AVG(COALESCE(days_since_last_transaction::DOUBLE, (SELECT fill_value FROM fills WHERE column_name = 'days_since_last_transaction'))) AS mean,
           stddev_pop(COALESCE(days_since_last_transaction::DOUBLE, (SELECT fill_value FROM fills WHERE column_name = 'days_since_last_transaction'))) AS sd,
           (SELECT fill_value FROM fills WHERE column_name = 'days_since_last_transaction') AS fill FROM train
    UNION ALL
    SELECT 'ticket_count' AS column_name, AVG(COALESCE(ticket_count::DOUBLE, (SELECT fill_value FROM fills WHERE column_name = 'ticket_count'))) AS mean,
           stddev_pop(COALESCE(ticket_count::DOUBLE, (SELECT fill_value FROM fills WHERE column_name = 'ticket_count'))) AS sd,
           (SELECT fill_value FROM fills WHERE column_name = 'ticket_count') AS fill FROM train
    UNION ALL
    SELECT 'high_priority_tickets' AS column_name, AVG(COALESCE(high_priority_tickets::DOUBLE, (SELECT fill_value FROM fills WHERE column_name = 'high_priority_tickets'))) AS mean,
           stddev_pop(COALESCE(high_priority_tickets::DOUBLE, (SELECT fill_value FROM fills WHERE column_name = 'high_priority_tickets'))) AS sd,
           (SELECT fill_value FROM fills WHERE column_name = 'high_priority_tickets') AS fill FROM train
    UNION ALL
    SELECT 'avg_resolution_time' AS column_name, AVG(COALESCE(avg_resolution_time::DOUBLE, (SELECT fill_value FROM fills WHERE column_name = 'avg_resolution_time'))) AS mean,
           stddev_pop(COALESCE(avg_resolution_time::DOUBLE, (SELECT fill_value FROM fills WHERE column_name = 'avg_resolution_time'))) AS sd,
           (SELECT fill_value FROM fills WHERE column_name = 'avg_resolution_time') AS fill FROM train
    UNION ALL
    SELECT 'avg_daily_usage' AS column_name, AVG(COALESCE(avg_daily_usage::DOUBLE, (SELECT fill_value FROM fills WHERE column_name = 'avg_daily_usage'))) AS mean,
           stddev_pop(COALESCE(avg_daily_usage::DOUBLE, (SELECT fill_value FROM fills WHERE column_name = 'avg_daily_usage'))) AS sd,
           (SELECT fill_value FROM fills WHERE column_name = 'avg_daily_usage') AS fill FROM train
    UNION ALL
    SELECT 'median_usage' AS column_name, AVG(COALESCE(median_usage::DOUBLE, (SELECT fill_value FROM fills WHERE column_name = 'median_usage'))) AS mean,
           stddev_pop(COALESCE(median_usage::DOUBLE, (SELECT fill_value FROM fills WHERE column_name = 'median_usage'))) AS sd,
           (SELECT fill_value FROM fills WHERE column_name = 'median_usage') AS fill FROM train
    UNION ALL
    SELECT 'usage_variability' AS column_name, AVG(COALESCE(usage_variability::DOUBLE, (SELECT fill_value FROM fills WHERE column_name = 'usage_variability'))) AS mean,
           stddev_pop(COALESCE(usage_variability::DOUBLE, (SELECT fill_value FROM fills WHERE column_name = 'usage_variability'))) AS sd,
           (SELECT fill_value FROM fills WHERE column_name = 'usage_variability') AS fill FROM train
    UNION ALL
    SELECT 'active_months' AS column_name, AVG(COALESCE(active_months::DOUBLE, (SELECT fill_value FROM fills WHERE column_name = 'active_months'))) AS mean,
           stddev_pop(COALESCE(active_months::DOUBLE, (SELECT fill_value FROM fills WHERE column_name = 'active_months'))) AS sd,
           (SELECT fill_value FROM fills WHERE column_name = 'active_months') AS fill FROM train
    UNION ALL
    SELECT 'plan_id' AS column_name, AVG(COALESCE(plan_id::DOUBLE, (SELECT fill_value FROM fills WHERE column_name = 'plan_id'))) AS mean,
           stddev_pop(COALESCE(plan_id::DOUBLE, (SELECT fill_value FROM fills WHERE column_name = 'plan_id'))) AS sd,
           (SELECT fill_value FROM fills WHERE column_name = 'plan_id') AS fill FROM train
    UNION ALL
    SELECT 'monthly_fee' AS column_name, AVG(COALESCE(monthly_fee::DOUBLE, (SELECT fill_value FROM fills WHERE column_name = 'monthly_fee'))) AS mean,
           stddev_pop(COALESCE(monthly_fee::DOUBLE, (SELECT fill_value FROM fills WHERE column_name = 'monthly_fee'))) AS sd,
           (SELECT fill_value FROM fills WHERE column_name = 'monthly_fee') AS fill FROM train
    UNION ALL
    SELECT 'subscription_tenure_days' AS column_name, AVG(COALESCE(subscription_tenure_days::DOUBLE, (SELECT fill_value FROM fills WHERE column_name = 'subscription_tenure_days'))) AS mean,
           stddev_pop(COALESCE(subscription_tenure_days::DOUBLE, (SELECT fill_value FROM fills WHERE column_name = 'subscription_tenure_days'))) AS sd,
           (SELECT fill_value FROM fills WHERE column_name = 'subscription_tenure_days') AS fill FROM train
    UNION ALL
    SELECT 'plan_changes' AS column_name, AVG(COALESCE(plan_changes::DOUBLE, (SELECT fill_value FROM fills WHERE column_name = 'plan_changes'))) AS mean,
           stddev_pop(COALESCE(plan_changes::DOUBLE, (SELECT fill_value FROM fills WHERE column_name = 'plan_changes'))) AS sd,
           (SELECT fill_value FROM fills WHERE column_name = 'plan_changes') AS fill FROM train
    UNION ALL
    SELECT 'customer_tenure_months' AS column_name, AVG(COALESCE(customer_tenure_months::DOUBLE, (SELECT fill_value FROM fills WHERE column_name = 'customer_tenure_months'))) AS mean,
           stddev_pop(COALESCE(customer_tenure_months::DOUBLE, (SELECT fill_value FROM fills WHERE column_name = 'customer_tenure_months'))) AS sd,
           (SELECT fill_value FROM fills WHERE column_name = 'customer_tenure_months') AS fill FROM train
    UNION ALL
    SELECT 'customer_tenure_years' AS column_name, AVG(COALESCE(customer_tenure_years::DOUBLE, (SELECT fill_value FROM fills WHERE column_name = 'customer_tenure_years'))) AS mean,
           stddev_pop(COALESCE(customer_tenure_years::DOUBLE, (SELECT fill_value FROM fills WHERE column_name = 'customer_tenure_years'))) AS sd,
           (SELECT fill_value FROM fills WHERE column_name = 'customer_tenure_years') AS fill FROM train
    UNION ALL
    SELECT 'join_month' AS column_name, AVG(COALESCE(join_month::DOUBLE, (SELECT fill_value FROM fills WHERE column_name = 'join_month'))) AS mean,
           stddev_pop(COALESCE(join_month::DOUBLE, (SELECT fill_value FROM fills WHERE column_name = 'join_month'))) AS sd,
           (SELECT fill_value FROM fills WHERE column_name = 'join_month') AS fill FROM train
    UNION ALL
    SELECT 'join_quarter' AS column_name, AVG(COALESCE(join_quarter::DOUBLE, (SELECT fill_value FROM fills WHERE column_name = 'join_quarter'))) AS mean,
           stddev_pop(COALESCE(join_quarter::DOUBLE, (SELECT fill_value FROM fills WHERE column_name = 'join_quarter'))) AS sd,
           (SELECT fill_value FROM fills WHERE column_name = 'join_quarter') AS fill FROM train
    UNION ALL
    SELECT 'join_year' AS column_name, AVG(COALESCE(join_year::DOUBLE, (SELECT fill_value FROM fills WHERE column_name = 'join_year'))) AS mean,
           stddev_pop(COALESCE(join_year::DOUBLE, (SELECT fill_value FROM fills WHERE column_name = 'join_year'))) AS sd,
           (SELECT fill_value FROM fills WHERE column_name = 'join_year') AS fill FROM train
    UNION ALL
    SELECT 'join_day_of_week' AS column_name, AVG(COALESCE(join_day_of_week::DOUBLE, (SELECT fill_value FROM fills WHERE column_name = 'join_day_of_week'))) AS mean,
           stddev_pop(COALESCE(join_day_of_week::DOUBLE, (SELECT fill_value FROM fills WHERE column_name = 'join_day_of_week'))) AS sd,
           (SELECT fill_value FROM fills WHERE column_name = 'join_day_of_week') AS fill FROM train
    UNION ALL
    SELECT 'join_is_weekend' AS column_name, AVG(COALESCE(join_is_weekend::DOUBLE, (SELECT fill_value FROM fills WHERE column_name = 'join_is_weekend'))) AS mean,
           stddev_pop(COALESCE(join_is_weekend::DOUBLE, (SELECT fill_value FROM fills WHERE column_name = 'join_is_weekend'))) AS sd,
           (SELECT fill_value FROM fills WHERE column_name = 'join_is_weekend') AS fill FROM train
    UNION ALL
    SELECT 'months_since_last_transaction' AS column_name, AVG(COALESCE(months_since_last_transaction::DOUBLE, (SELECT fill_value FROM fills WHERE column_name = 'months_since_last_transaction'))) AS mean,
           stddev_pop(COALESCE(months_since_last_transaction::DOUBLE, (SELECT fill_value FROM fills WHERE column_name = 'months_since_last_transaction'))) AS sd,
           (SELECT fill_value FROM fills WHERE column_name = 'months_since_last_transaction') AS fill FROM train
    UNION ALL
    SELECT 'transaction_frequency' AS column_name, AVG(COALESCE(transaction_frequency::DOUBLE, (SELECT fill_value FROM fills WHERE column_name = 'transaction_frequency'))) AS mean,
           stddev_pop(COALESCE(transaction_frequency::DOUBLE, (SELECT fill_value FROM fills WHERE column_name = 'transaction_frequency'))) AS sd,
           (SELECT fill_value FROM fills WHERE column_name = 'transaction_frequency') AS fill FROM train
    UNION ALL
    SELECT 'subscription_tenure_months' AS column_name, AVG(COALESCE(subscription_tenure_months::DOUBLE, (SELECT fill_value FROM fills WHERE column_name = 'subscription_tenure_months'))) AS mean,
           stddev_pop(COALESCE(subscription_tenure_months::DOUBLE, (SELECT fill_value FROM fills WHERE column_name = 'subscription_tenure_months'))) AS sd,
           (SELECT fill_value FROM fills WHERE column_name = 'subscription_tenure_months') AS fill FROM train
    UNION ALL
    SELECT 'subscription_tenure_years' AS column_name, AVG(COALESCE(subscription_tenure_years::DOUBLE, (SELECT fill_value FROM fills WHERE column_name = 'subscription_tenure_years'))) AS mean,
           stddev_pop(COALESCE(subscription_tenure_years::DOUBLE, (SELECT fill_value FROM fills WHERE column_name = 'subscription_tenure_years'))) AS sd,
           (SELECT fill_value FROM fills WHERE column_name = 'subscription_tenure_years') AS fill FROM train
    UNION ALL
    SELECT 'avg_transaction_amount' AS column_name, AVG(COALESCE(avg_transaction_amount::DOUBLE, (SELECT fill_value FROM fills WHERE column_name = 'avg_transaction_amount'))) AS mean,
           stddev_pop(COALESCE(avg_transaction_amount::DOUBLE, (SELECT fill_value FROM fills WHERE column_name = 'avg_transaction_amount'))) AS sd,
           (SELECT fill_value FROM fills WHERE column_name = 'avg_transaction_amount') AS fill FROM train
    UNION ALL
    SELECT 'daily_spend' AS column_name, AVG(COALESCE(daily_spend::DOUBLE, (SELECT fill_value FROM fills WHERE column_name = 'daily_spend'))) AS mean,
           stddev_pop(COALESCE(daily_spend::DOUBLE, (SELECT fill_value FROM fills WHERE column_name = 'daily_spend'))) AS sd,
           (SELECT fill_value FROM fills WHERE column_name = 'daily_spend') AS fill FROM train
    UNION ALL
    SELECT 'monthly_spend' AS column_name, AVG(COALESCE(monthly_spend::DOUBLE, (SELECT fill_value FROM fills WHERE column_name = 'monthly_spend'))) AS mean,
           stddev_pop(COALESCE(monthly_spend::DOUBLE, (SELECT fill_value FROM fills WHERE column_name = 'monthly_spend'))) AS sd,
           (SELECT fill_value FROM fills WHERE column_name = 'monthly_spend') AS fill FROM train
    UNION ALL
    SELECT 'annual_spend' AS column_name, AVG(COALESCE(annual_spend::DOUBLE, (SELECT fill_value FROM fills WHERE column_name = 'annual_spend'))) AS mean,
           stddev_pop(COALESCE(annual_spend::DOUBLE, (SELECT fill_value FROM fills WHERE column_name = 'annual_spend'))) AS sd,
           (SELECT fill_value FROM fills WHERE column_name = 'annual_spend') AS fill FROM train
    UNION ALL
    SELECT 'usage_skew_ratio' AS column_name, AVG(COALESCE(usage_skew_ratio::DOUBLE, (SELECT fill_value FROM fills WHERE column_name = 'usage_skew_ratio'))) AS mean,
           stddev_pop(COALESCE(usage_skew_ratio::DOUBLE, (SELECT fill_value FROM fills WHERE column_name = 'usage_skew_ratio'))) AS sd,
           (SELECT fill_value FROM fills WHERE column_name = 'usage_skew_ratio') AS fill FROM train
    UNION ALL
    SELECT 'tickets_per_month' AS column_name, AVG(COALESCE(tickets_per_month::DOUBLE, (SELECT fill_value FROM fills WHERE column_name = 'tickets_per_month'))) AS mean,
           stddev_pop(COALESCE(tickets_per_month::DOUBLE, (SELECT fill_value FROM fills WHERE column_name = 'tickets_per_month'))) AS sd,
           (SELECT fill_value FROM fills WHERE column_name = 'tickets_per_month') AS fill FROM train
    UNION ALL
    SELECT 'high_priority_ticket_ratio' AS column_name, AVG(COALESCE(high_priority_ticket_ratio::DOUBLE, (SELECT fill_value FROM fills WHERE column_name = 'high_priority_ticket_ratio'))) AS mean,
           stddev_pop(COALESCE(high_priority_ticket_ratio::DOUBLE, (SELECT fill_value FROM fills WHERE column_name = 'high_priority_ticket_ratio'))) AS sd,
           (SELECT fill_value FROM fills WHERE column_name = 'high_priority_ticket_ratio') AS fill FROM train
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
), filled AS (
    SELECT v.column_name, COALESCE(v.value, m.fill_value) AS category
    FROM vals v LEFT JOIN modes m ON m.column_name = v.column_name
), catlists AS (
    SELECT column_name, list(category ORDER BY category COLLATE "binary") AS cats
    FROM (SELECT DISTINCT column_name, category FROM filled WHERE category IS NOT NULL) d
    GROUP BY column_name
), labelled AS (
    SELECT tfr.*, CASE WHEN cut.pos < cut.n_test THEN 'test' WHEN cut.pos < cut.n_test + cut.n_val THEN 'validation' ELSE 'train' END AS split,
           COALESCE(tfr.gender, (SELECT fill_value FROM modes WHERE column_name = 'gender')) AS gender_filled,
           COALESCE(tfr.city, (SELECT fill_value FROM modes WHERE column_name = 'city')) AS city_filled,
           COALESCE(tfr.state, (SELECT fill_value FROM modes WHERE column_name = 'state')) AS state_filled,
           COALESCE(tfr.country, (SELECT fill_value FROM modes WHERE column_name = 'country')) AS country_filled
    FROM tfr JOIN cut ON cut.customer_id = tfr.customer_id
    WHERE tfr.churn_status IS NOT NULL
)
SELECT r.customer_id, r.split, CAST(r.churn_status AS INTEGER) AS label,
       list_transform(list_filter([
        struct_pack(keep := (SELECT fill IS NOT NULL FROM scaled WHERE column_name = 'age'), v := (COALESCE(r.age::DOUBLE, (SELECT fill FROM scaled WHERE column_name = 'age')) - (SELECT mean FROM scaled WHERE column_name = 'age')) / (SELECT CASE WHEN sd = 0 OR sd IS NULL THEN 1.0 ELSE sd END FROM scaled WHERE column_name = 'age')),
        struct_pack(keep := (SELECT fill IS NOT NULL FROM scaled WHERE column_name = 'customer_tenure_days'), v := (COALESCE(r.customer_tenure_days::DOUBLE, (SELECT fill FROM scaled WHERE column_name = 'customer_tenure_days')) - (SELECT mean FROM scaled WHERE column_name = 'customer_tenure_days')) / (SELECT CASE WHEN sd = 0 OR sd IS NULL THEN 1.0 ELSE sd END FROM scaled WHERE column_name = 'customer_tenure_days')),
        struct_pack(keep := (SELECT fill IS NOT NULL FROM scaled WHERE column_name = 'transaction_count'), v := (COALESCE(r.transaction_count::DOUBLE, (SELECT fill FROM scaled WHERE column_name = 'transaction_count')) - (SELECT mean FROM scaled WHERE column_name = 'transaction_count')) / (SELECT CASE WHEN sd = 0 OR sd IS NULL THEN 1.0 ELSE sd END FROM scaled WHERE column_name = 'transaction_count')),
        struct_pack(keep := (SELECT fill IS NOT NULL FROM scaled WHERE column_name = 'total_spent'), v := (COALESCE(r.total_spent::DOUBLE, (SELECT fill FROM scaled WHERE column_name = 'total_spent')) - (SELECT mean FROM scaled WHERE column_name = 'total_spent')) / (SELECT CASE WHEN sd = 0 OR sd IS NULL THEN 1.0 ELSE sd END FROM scaled WHERE column_name = 'total_spent')),
        struct_pack(keep := (SELECT fill IS NOT NULL FROM scaled WHERE column_name = 'avg_transaction_value'), v := (COALESCE(r.avg_transaction_value::DOUBLE, (SELECT fill FROM scaled WHERE column_name = 'avg_transaction_value')) - (SELECT mean FROM scaled WHERE column_name = 'avg_transaction_value')) / (SELECT CASE WHEN sd = 0 OR sd IS NULL THEN 1.0 ELSE sd END FROM scaled WHERE column_name = 'avg_transaction_value')),
        struct_pack(keep := (SELECT fill IS NOT NULL FROM scaled WHERE column_name = 'unique_products_purchased'), v := (COALESCE(r.unique_products_purchased::DOUBLE, (SELECT fill FROM scaled WHERE column_name = 'unique_products_purchased')) - (SELECT mean FROM scaled WHERE column_name = 'unique_products_purchased')) / (SELECT CASE WHEN sd = 0 OR sd IS NULL THEN 1.0 ELSE sd END FROM scaled WHERE column_name = 'unique_products_purchased')),
        struct_pack(keep := (SELECT fill IS NOT NULL FROM scaled WHERE column_name = 'days_since_last_transaction'), v := (COALESCE(r.days_since_last_transaction::DOUBLE, (SELECT fill FROM scaled WHERE column_name = 'days_since_last_transaction')) - (SELECT mean FROM scaled WHERE column_name = 'days_since_last_transaction')) / (SELECT CASE WHEN sd = 0 OR sd IS NULL THEN 1.0 ELSE sd END FROM scaled WHERE column_name = 'days_since_last_transaction')),
        struct_pack(keep := (SELECT fill IS NOT NULL FROM scaled WHERE column_name = 'ticket_count'), v := (COALESCE(r.ticket_count::DOUBLE, (SELECT fill FROM scaled WHERE column_name = 'ticket_count')) - (SELECT mean FROM scaled WHERE column_name = 'ticket_count')) / (SELECT CASE WHEN sd = 0 OR sd IS NULL THEN 1.0 ELSE sd END FROM scaled WHERE column_name = 'ticket_count')),
        struct_pack(keep := (SELECT fill IS NOT NULL FROM scaled WHERE column_name = 'high_priority_tickets'), v := (COALESCE(r.high_priority_tickets::DOUBLE, (SELECT fill FROM scaled WHERE column_name = 'high_priority_tickets')) - (SELECT mean FROM scaled WHERE column_name = 'high_priority_tickets')) / (SELECT CASE WHEN sd = 0 OR sd IS NULL THEN 1.0 ELSE sd END FROM scaled WHERE column_name = 'high_priority_tickets')),
        struct_pack(keep := (SELECT fill IS NOT NULL FROM scaled WHERE column_name = 'avg_resolution_time'), v := (COALESCE(r.avg_resolution_time::DOUBLE, (SELECT fill FROM scaled WHERE column_name = 'avg_resolution_time')) - (SELECT mean FROM scaled WHERE column_name = 'avg_resolution_time')) / (SELECT CASE WHEN sd = 0 OR sd IS NULL THEN 1.0 ELSE sd END FROM scaled WHERE column_name = 'avg_resolution_time')),
        struct_pack(keep := (SELECT fill IS NOT NULL FROM scaled WHERE column_name = 'avg_daily_usage'), v := (COALESCE(r.avg_daily_usage::DOUBLE, (SELECT fill FROM scaled WHERE column_name = 'avg_daily_usage')) - (SELECT mean FROM scaled WHERE column_name = 'avg_daily_usage')) / (SELECT CASE WHEN sd = 0 OR sd IS NULL THEN 1.0 ELSE sd END FROM scaled WHERE column_name = 'avg_daily_usage')),
        struct_pack(keep := (SELECT fill IS NOT NULL FROM scaled WHERE column_name = 'median_usage'), v := (COALESCE(r.median_usage::DOUBLE, (SELECT fill FROM scaled WHERE column_name = 'median_usage')) - (SELECT mean FROM scaled WHERE column_name = 'median_usage')) / (SELECT CASE WHEN sd = 0 OR sd IS NULL THEN 1.0 ELSE sd END FROM scaled WHERE column_name = 'median_usage')),
        struct_pack(keep := (SELECT fill IS NOT NULL FROM scaled WHERE column_name = 'usage_variability'), v := (COALESCE(r.usage_variability::DOUBLE, (SELECT fill FROM scaled WHERE column_name = 'usage_variability')) - (SELECT mean FROM scaled WHERE column_name = 'usage_variability')) / (SELECT CASE WHEN sd = 0 OR sd IS NULL THEN 1.0 ELSE sd END FROM scaled WHERE column_name = 'usage_variability')),
        struct_pack(keep := (SELECT fill IS NOT NULL FROM scaled WHERE column_name = 'active_months'), v := (COALESCE(r.active_months::DOUBLE, (SELECT fill FROM scaled WHERE column_name = 'active_months')) - (SELECT mean FROM scaled WHERE column_name = 'active_months')) / (SELECT CASE WHEN sd = 0 OR sd IS NULL THEN 1.0 ELSE sd END FROM scaled WHERE column_name = 'active_months')),
        struct_pack(keep := (SELECT fill IS NOT NULL FROM scaled WHERE column_name = 'plan_id'), v := (COALESCE(r.plan_id::DOUBLE, (SELECT fill FROM scaled WHERE column_name = 'plan_id')) - (SELECT mean FROM scaled WHERE column_name = 'plan_id')) / (SELECT CASE WHEN sd = 0 OR sd IS NULL THEN 1.0 ELSE sd END FROM scaled WHERE column_name = 'plan_id')),
        struct_pack(keep := (SELECT fill IS NOT NULL FROM scaled WHERE column_name = 'monthly_fee'), v := (COALESCE(r.monthly_fee::DOUBLE, (SELECT fill FROM scaled WHERE column_name = 'monthly_fee')) - (SELECT mean FROM scaled WHERE column_name = 'monthly_fee')) / (SELECT CASE WHEN sd = 0 OR sd IS NULL THEN 1.0 ELSE sd END FROM scaled WHERE column_name = 'monthly_fee')),
        struct_pack(keep := (SELECT fill IS NOT NULL FROM scaled WHERE column_name = 'subscription_tenure_days'), v := (COALESCE(r.subscription_tenure_days::DOUBLE, (SELECT fill FROM scaled WHERE column_name = 'subscription_tenure_days')) - (SELECT mean FROM scaled WHERE column_name = 'subscription_tenure_days')) / (SELECT CASE WHEN sd = 0 OR sd IS NULL THEN 1.0 ELSE sd END FROM scaled WHERE column_name = 'subscription_tenure_days')),
        struct_pack(keep := (SELECT fill IS NOT NULL FROM scaled WHERE column_name = 'plan_changes'), v := (COALESCE(r.plan_changes::DOUBLE, (SELECT fill FROM scaled WHERE column_name = 'plan_changes')) - (SELECT mean FROM scaled WHERE column_name = 'plan_changes')) / (SELECT CASE WHEN sd = 0 OR sd IS NULL THEN 1.0 ELSE sd END FROM scaled WHERE column_name = 'plan_changes')),
        struct_pack(keep := (SELECT fill IS NOT NULL FROM scaled WHERE column_name = 'customer_tenure_months'), v := (COALESCE(r.customer_tenure_months::DOUBLE, (SELECT fill FROM scaled WHERE column_name = 'customer_tenure_months')) - (SELECT mean FROM scaled WHERE column_name = 'customer_tenure_months')) / (SELECT CASE WHEN sd = 0 OR sd IS NULL THEN 1.0 ELSE sd END FROM scaled WHERE column_name = 'customer_tenure_months')),
        struct_pack(keep := (SELECT fill IS NOT NULL FROM scaled WHERE column_name = 'customer_tenure_years'), v := (COALESCE(r.customer_tenure_years::DOUBLE, (SELECT fill FROM scaled WHERE column_name = 'customer_tenure_years')) - (SELECT mean FROM scaled WHERE column_name = 'customer_tenure_years')) / (SELECT CASE WHEN sd = 0 OR sd IS NULL THEN 1.0 ELSE sd END FROM scaled WHERE column_name = 'customer_tenure_years')),
        struct_pack(keep := (SELECT fill IS NOT NULL FROM scaled WHERE column_name = 'join_month'), v := (COALESCE(r.join_month::DOUBLE, (SELECT fill FROM scaled WHERE column_name = 'join_month')) - (SELECT mean FROM scaled WHERE column_name = 'join_month')) / (SELECT CASE WHEN sd = 0 OR sd IS NULL THEN 1.0 ELSE sd END FROM scaled WHERE column_name = 'join_month')),
        struct_pack(keep := (SELECT fill IS NOT NULL FROM scaled WHERE column_name = 'join_quarter'), v := (COALESCE(r.join_quarter::DOUBLE, (SELECT fill FROM scaled WHERE column_name = 'join_quarter')) - (SELECT mean FROM scaled WHERE column_name = 'join_quarter')) / (SELECT CASE WHEN sd = 0 OR sd IS NULL THEN 1.0 ELSE sd END FROM scaled WHERE column_name = 'join_quarter')),
        struct_pack(keep := (SELECT fill IS NOT NULL FROM scaled WHERE column_name = 'join_year'), v := (COALESCE(r.join_year::DOUBLE, (SELECT fill FROM scaled WHERE column_name = 'join_year')) - (SELECT mean FROM scaled WHERE column_name = 'join_year')) / (SELECT CASE WHEN sd = 0 OR sd IS NULL THEN 1.0 ELSE sd END FROM scaled WHERE column_name = 'join_year')),
        struct_pack(keep := (SELECT fill IS NOT NULL FROM scaled WHERE column_name = 'join_day_of_week'), v := (COALESCE(r.join_day_of_week::DOUBLE, (SELECT fill FROM scaled WHERE column_name = 'join_day_of_week')) - (SELECT mean FROM scaled WHERE column_name = 'join_day_of_week')) / (SELECT CASE WHEN sd = 0 OR sd IS NULL THEN 1.0 ELSE sd END FROM scaled WHERE column_name = 'join_day_of_week')),
        struct_pack(keep := (SELECT fill IS NOT NULL FROM scaled WHERE column_name = 'join_is_weekend'), v := (COALESCE(r.join_is_weekend::DOUBLE, (SELECT fill FROM scaled WHERE column_name = 'join_is_weekend')) - (SELECT mean FROM scaled WHERE column_name = 'join_is_weekend')) / (SELECT CASE WHEN sd = 0 OR sd IS NULL THEN 1.0 ELSE sd END FROM scaled WHERE column_name = 'join_is_weekend')),
        struct_pack(keep := (SELECT fill IS NOT NULL FROM scaled WHERE column_name = 'months_since_last_transaction'), v := (COALESCE(r.months_since_last_transaction::DOUBLE, (SELECT fill FROM scaled WHERE column_name = 'months_since_last_transaction')) - (SELECT mean FROM scaled WHERE column_name = 'months_since_last_transaction')) / (SELECT CASE WHEN sd = 0 OR sd IS NULL THEN 1.0 ELSE sd END FROM scaled WHERE column_name = 'months_since_last_transaction')),
        struct_pack(keep := (SELECT fill IS NOT NULL FROM scaled WHERE column_name = 'transaction_frequency'), v := (COALESCE(r.transaction_frequency::DOUBLE, (SELECT fill FROM scaled WHERE column_name = 'transaction_frequency')) - (SELECT mean FROM scaled WHERE column_name = 'transaction_frequency')) / (SELECT CASE WHEN sd = 0 OR sd IS NULL THEN 1.0 ELSE sd END FROM scaled WHERE column_name = 'transaction_frequency')),
        struct_pack(keep := (SELECT fill IS NOT NULL FROM scaled WHERE column_name = 'subscription_tenure_months'), v := (COALESCE(r.subscription_tenure_months::DOUBLE, (SELECT fill FROM scaled WHERE column_name = 'subscription_tenure_months')) - (SELECT mean FROM scaled WHERE column_name = 'subscription_tenure_months')) / (SELECT CASE WHEN sd = 0 OR sd IS NULL THEN 1.0 ELSE sd END FROM scaled WHERE column_name = 'subscription_tenure_months')),
        struct_pack(keep := (SELECT fill IS NOT NULL FROM scaled WHERE column_name = 'subscription_tenure_years'), v := (COALESCE(r.subscription_tenure_years::DOUBLE, (SELECT fill FROM scaled WHERE column_name = 'subscription_tenure_years')) - (SELECT mean FROM scaled WHERE column_name = 'subscription_tenure_years')) / (SELECT CASE WHEN sd = 0 OR sd IS NULL THEN 1.0 ELSE sd END FROM scaled WHERE column_name = 'subscription_tenure_years')),
        struct_pack(keep := (SELECT fill IS NOT NULL FROM scaled WHERE column_name = 'avg_transaction_amount'), v := (COALESCE(r.avg_transaction_amount::DOUBLE, (SELECT fill FROM scaled WHERE column_name = 'avg_transaction_amount')) - (SELECT mean FROM scaled WHERE column_name = 'avg_transaction_amount')) / (SELECT CASE WHEN sd = 0 OR sd IS NULL THEN 1.0 ELSE sd END FROM scaled WHERE column_name = 'avg_transaction_amount')),
        struct_pack(keep := (SELECT fill IS NOT NULL FROM scaled WHERE column_name = 'daily_spend'), v := (COALESCE(r.daily_spend::DOUBLE, (SELECT fill FROM scaled WHERE column_name = 'daily_spend')) - (SELECT mean FROM scaled WHERE column_name = 'daily_spend')) / (SELECT CASE WHEN sd = 0 OR sd IS NULL THEN 1.0 ELSE sd END FROM scaled WHERE column_name = 'daily_spend')),
        struct_pack(keep := (SELECT fill IS NOT NULL FROM scaled WHERE column_name = 'monthly_spend'), v := (COALESCE(r.monthly_spend::DOUBLE, (SELECT fill FROM scaled WHERE column_name = 'monthly_spend')) - (SELECT mean FROM scaled WHERE column_name = 'monthly_spend')) / (SELECT CASE WHEN sd = 0 OR sd IS NULL THEN 1.0 ELSE sd END FROM scaled WHERE column_name = 'monthly_spend')),
        struct_pack(keep := (SELECT fill IS NOT NULL FROM scaled WHERE column_name = 'annual_spend'), v := (COALESCE(r.annual_spend::DOUBLE, (SELECT fill FROM scaled WHERE column_name = 'annual_spend')) - (SELECT mean FROM scaled WHERE column_name = 'annual_spend')) / (SELECT CASE WHEN sd = 0 OR sd IS NULL THEN 1.0 ELSE sd END FROM scaled WHERE column_name = 'annual_spend')),
        struct_pack(keep := (SELECT fill IS NOT NULL FROM scaled WHERE column_name = 'usage_skew_ratio'), v := (COALESCE(r.usage_skew_ratio::DOUBLE, (SELECT fill FROM scaled WHERE column_name = 'usage_skew_ratio')) - (SELECT mean FROM scaled WHERE column_name = 'usage_skew_ratio')) / (SELECT CASE WHEN sd = 0 OR sd IS NULL THEN 1.0 ELSE sd END FROM scaled WHERE column_name = 'usage_skew_ratio')),
        struct_pack(keep := (SELECT fill IS NOT NULL FROM scaled WHERE column_name = 'tickets_per_month'), v := (COALESCE(r.tickets_per_month::DOUBLE, (SELECT fill FROM scaled WHERE column_name = 'tickets_per_month')) - (SELECT mean FROM scaled WHERE column_name = 'tickets_per_month')) / (SELECT CASE WHEN sd = 0 OR sd IS NULL THEN 1.0 ELSE sd END FROM scaled WHERE column_name = 'tickets_per_month')),
        struct_pack(keep := (SELECT fill IS NOT NULL FROM scaled WHERE column_name = 'high_priority_ticket_ratio'), v := (COALESCE(r.high_priority_ticket_ratio::DOUBLE, (SELECT fill FROM scaled WHERE column_name = 'high_priority_ticket_ratio')) - (SELECT mean FROM scaled WHERE column_name = 'high_priority_ticket_ratio')) / (SELECT CASE WHEN sd = 0 OR sd IS NULL THEN 1.0 ELSE sd END FROM scaled WHERE column_name = 'high_priority_ticket_ratio'))
       ], lambda s: s.keep), lambda s: s.v) ||
       list_transform(COALESCE((SELECT cats FROM catlists WHERE column_name = 'gender'), []::VARCHAR[]), lambda x: CASE WHEN x = r.gender_filled THEN 1.0 ELSE 0.0 END) ||
       list_transform(COALESCE((SELECT cats FROM catlists WHERE column_name = 'city'), []::VARCHAR[]), lambda x: CASE WHEN x = r.city_filled THEN 1.0 ELSE 0.0 END) ||
       list_transform(COALESCE((SELECT cats FROM catlists WHERE column_name = 'state'), []::VARCHAR[]), lambda x: CASE WHEN x = r.state_filled THEN 1.0 ELSE 0.0 END) ||
       list_transform(COALESCE((SELECT cats FROM catlists WHERE column_name = 'country'), []::VARCHAR[]), lambda x: CASE WHEN x = r.country_filled THEN 1.0 ELSE 0.0 END) AS features
FROM labelled r
