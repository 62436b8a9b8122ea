-- Monthly cohort retention as of 2027-01-01, brute force over every cohort month (DuckDB dialect):
-- a customer is retained at offset k when a subscription is active at the start of the month
-- after cohort month k.
WITH people AS (
    SELECT DISTINCT customer_id, date_trunc('month', join_date) AS cohort FROM customers WHERE join_date IS NOT NULL
), sizes AS (
    SELECT cohort, COUNT(*) AS n FROM people GROUP BY cohort
), grid AS (
    SELECT s.cohort, s.n, k.k,
           CAST(s.cohort + to_months(CAST(k.k + 1 AS INTEGER)) AS TIMESTAMP) AS check_at
    FROM sizes s, range(0, 200) k(k)
    WHERE s.cohort + to_months(CAST(k.k + 1 AS INTEGER)) <= TIMESTAMP '2027-01-01'
), kept AS (
    SELECT g.cohort, g.k, COUNT(DISTINCT p.customer_id) AS retained
    FROM grid g
    JOIN people p ON p.cohort = g.cohort
    JOIN subscriptions s ON s.customer_id = p.customer_id
    WHERE s.start_date <= g.check_at AND (s.end_date IS NULL OR s.end_date > g.check_at) AND s.end_date IS DISTINCT FROM s.start_date
    GROUP BY g.cohort, g.k
)
SELECT strftime(g.cohort, '%Y-%m') AS cohort_month, CAST(g.k AS INTEGER) AS months_since_join,
       CAST(g.n AS BIGINT) AS cohort_customers, CAST(COALESCE(kept.retained, 0) AS BIGINT) AS retained_customers,
       COALESCE(kept.retained, 0)::DOUBLE / g.n AS retention_rate
FROM grid g LEFT JOIN kept ON kept.cohort = g.cohort AND kept.k = g.k
