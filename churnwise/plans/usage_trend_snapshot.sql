-- Each customer's newest rolling usage trend row, as of 2027-01-01 (DuckDB dialect).
SELECT customer_id, usage_date, daily_usage_minutes, recent_7day_avg_usage, prev_7day_avg_usage,
       usage_percent_change, recent_usage_variability, weekend_weekday_ratio
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY usage_date DESC, daily_usage_minutes DESC) AS rn FROM (
-- Rolling trends over distinct usage rows of the 30 days before 2027-01-01 (DuckDB dialect).
WITH d AS (
    SELECT DISTINCT customer_id, usage_date, daily_usage_minutes
    FROM product_usage WHERE usage_date >= DATE '2027-01-01' - INTERVAL 30 DAY
), w AS (
    SELECT customer_id, usage_date, daily_usage_minutes,
           SUM(daily_usage_minutes) OVER r7 ::DOUBLE / COUNT(daily_usage_minutes) OVER r7 AS recent_7day_avg_usage,
           SUM(daily_usage_minutes) OVER p7 ::DOUBLE / NULLIF(COUNT(daily_usage_minutes) OVER p7, 0) AS prev_7day_avg_usage,
           stddev_samp(daily_usage_minutes::DOUBLE) OVER r30 AS recent_usage_variability,
           SUM(CASE WHEN isodow(usage_date) >= 6 THEN daily_usage_minutes ELSE 0 END) OVER r30 ::DOUBLE
             / NULLIF(SUM(CASE WHEN isodow(usage_date) < 6 THEN daily_usage_minutes ELSE 0 END) OVER r30, 0)::DOUBLE
             AS weekend_weekday_ratio
    FROM d
    WINDOW o AS (PARTITION BY customer_id ORDER BY usage_date DESC, daily_usage_minutes DESC),
           r7 AS (o ROWS BETWEEN CURRENT ROW AND 6 FOLLOWING),
           p7 AS (o ROWS BETWEEN 7 FOLLOWING AND 13 FOLLOWING),
           r30 AS (o ROWS BETWEEN CURRENT ROW AND 29 FOLLOWING)
)
SELECT customer_id, usage_date, daily_usage_minutes, recent_7day_avg_usage, prev_7day_avg_usage,
       (recent_7day_avg_usage - prev_7day_avg_usage) / NULLIF(prev_7day_avg_usage, 0) * 100 AS usage_percent_change,
       recent_usage_variability, weekend_weekday_ratio
FROM w
) t) x
WHERE rn = 1
