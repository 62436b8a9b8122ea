-- Every subscriber at every month's start up to 2027-01-01, each measure looked up by date and arrival (DuckDB dialect).
WITH snapshots AS (
    SELECT unnest(generate_series((SELECT date_trunc('month', min(start_date)) FROM subscriptions)::TIMESTAMP,
                                  TIMESTAMP '2027-01-01', INTERVAL 1 MONTH)) AS t
), subscribed AS (
    SELECT t, customer_id, count(*) AS open_subscriptions, sum(monthly_fee) AS monthly_fee, min(start_date) AS since
    FROM snapshots JOIN subscriptions ON start_date <= t AND (end_date IS NULL OR end_date > t)
    GROUP BY t, customer_id
), staying AS (
    SELECT DISTINCT t, customer_id
    FROM snapshots JOIN subscriptions ON start_date <= t + INTERVAL 90 DAY AND (end_date IS NULL OR end_date > t + INTERVAL 90 DAY)
), paid AS (
    SELECT t, customer_id, count(*) AS n, sum(amount) AS spent, max(transaction_date) AS latest
    FROM snapshots JOIN (SELECT DISTINCT * FROM billing_transactions) r ON transaction_date < t AND (r.created_at IS NULL OR r.created_at < t)
    GROUP BY t, customer_id
), asked AS (
    SELECT t, customer_id, count(*) AS n FROM snapshots JOIN support_tickets ON created_at < t GROUP BY t, customer_id
), used AS (
    SELECT t, customer_id, sum(daily_usage_minutes)::DOUBLE / count(*) AS minutes
    FROM snapshots JOIN product_usage ON usage_date < t AND usage_date >= t - INTERVAL 12 MONTH AND (created_at IS NULL OR created_at < t)
    GROUP BY t, customer_id
), changed AS (
    SELECT t, customer_id, count(*) AS n
    FROM snapshots JOIN subscription_history ON change_date < t AND (created_at IS NULL OR created_at < t)
    GROUP BY t, customer_id
)
SELECT t::DATE AS snapshot_date, s.customer_id, open_subscriptions, monthly_fee, datesub('day', since, t) AS tenure_days,
       coalesce(paid.n, 0) AS transaction_count, coalesce(spent, 0) AS total_spent,
       datesub('day', latest, t) AS days_since_last_transaction, coalesce(asked.n, 0) AS ticket_count,
       minutes AS avg_daily_usage, coalesce(changed.n, 0) AS plan_changes,
       CASE WHEN t + INTERVAL 90 DAY <= TIMESTAMP '2027-01-01' THEN (staying.t IS NULL)::INT END AS churned
FROM subscribed s
LEFT JOIN staying USING (t, customer_id)
LEFT JOIN paid USING (t, customer_id)
LEFT JOIN asked USING (t, customer_id)
LEFT JOIN used USING (t, customer_id)
LEFT JOIN changed USING (t, customer_id)
