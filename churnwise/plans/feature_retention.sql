-- Feature use per month and in the month after (DuckDB dialect).
WITH objects AS (
    SELECT customer_id, date_trunc('month', usage_date)::DATE AS month,
           CASE WHEN json_valid(feature_usage) AND json_type(feature_usage) = 'OBJECT' THEN feature_usage::JSON END AS o
    FROM product_usage
), pairs AS (
    SELECT customer_id, month, unnest(map_entries(CAST(o AS MAP(VARCHAR, JSON)))) AS e FROM objects WHERE o IS NOT NULL
), used AS (
    SELECT DISTINCT customer_id, month, e.key AS feature FROM pairs
    WHERE json_type(e.value) IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') AND TRY_CAST(e.value::VARCHAR AS DOUBLE) > 0
), counted AS (
    SELECT u.month, u.feature, count(*) AS customers, count(n.customer_id) AS retained
    FROM used u
    LEFT JOIN used n ON n.customer_id = u.customer_id AND n.feature = u.feature AND n.month = u.month + INTERVAL 1 MONTH
    GROUP BY u.month, u.feature
)
SELECT month, feature, active_customers, customers,
       CASE WHEN month < (SELECT max(month) FROM objects) THEN retained END AS retained,
       CASE WHEN month < (SELECT max(month) FROM objects) THEN retained / customers END AS retention_rate
FROM counted
JOIN (SELECT month, count(DISTINCT customer_id) AS active_customers FROM objects GROUP BY month) USING (month)
