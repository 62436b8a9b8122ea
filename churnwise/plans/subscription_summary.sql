-- Tenure, plan changes and label per subscription group, as of 2027-01-01 (DuckDB dialect).
SELECT s.customer_id, s.plan_id, s.monthly_fee, s.start_date, s.end_date,
       CAST(trunc((epoch_us(COALESCE(s.end_date, TIMESTAMP '2027-01-01')) - epoch_us(s.start_date)) / 86400000000.0) AS BIGINT)
           AS subscription_tenure_days,
       CAST(COUNT(h.change_date) AS BIGINT) AS plan_changes,
       CAST(CASE WHEN s.end_date IS NULL THEN 0 ELSE 1 END AS INTEGER) AS churn_status
FROM subscriptions s
LEFT JOIN subscription_history h ON s.customer_id = h.customer_id
GROUP BY s.customer_id, s.plan_id, s.monthly_fee, s.start_date, s.end_date
