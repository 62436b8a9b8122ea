-- Usage over the twelve months before 2027-01-01, no upper bound (DuckDB dialect).
SELECT customer_id,
       SUM(daily_usage_minutes)::DOUBLE / COUNT(daily_usage_minutes) AS avg_daily_usage,
       quantile_cont(daily_usage_minutes::DOUBLE, 0.5) AS median_usage,
       stddev_samp(daily_usage_minutes::DOUBLE) AS usage_variability,
       CAST(COUNT(DISTINCT date_trunc('month', usage_date)) AS BIGINT) AS active_months
FROM product_usage
WHERE usage_date >= DATE '2027-01-01' - INTERVAL 12 MONTH
GROUP BY customer_id
