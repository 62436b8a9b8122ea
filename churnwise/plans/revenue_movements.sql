-- Recurring revenue at every month start up to 2027-01-01, customer by customer (DuckDB dialect).
WITH starts AS (
    SELECT unnest(generate_series((SELECT date_trunc('month', min(start_date)) FROM subscriptions)::TIMESTAMP,
                                  TIMESTAMP '2027-01-01', INTERVAL 1 MONTH)) AS t
), latest AS (
    SELECT t, subscription_id, arg_max(new_plan_id, (change_date, history_id)) AS plan
    FROM starts JOIN subscription_history ON change_date <= t AND new_plan_id IS NOT NULL
    GROUP BY t, subscription_id
), fees AS (
    SELECT plan_id, min(monthly_fee) AS fee FROM plans GROUP BY plan_id
), revenue AS (
    SELECT s.t, u.customer_id,
           sum(CASE WHEN f.fee IS NOT NULL AND l.plan <> u.plan_id THEN f.fee ELSE u.monthly_fee END) AS r
    FROM starts s
    JOIN subscriptions u ON u.start_date <= s.t AND (u.end_date IS NULL OR u.end_date > s.t)
    LEFT JOIN latest l ON l.t = s.t AND l.subscription_id = u.subscription_id
    LEFT JOIN fees f ON f.plan_id = l.plan
    GROUP BY s.t, u.customer_id
), everyone AS (
    SELECT t, customer_id, coalesce(r, 0) AS r
    FROM starts CROSS JOIN (SELECT DISTINCT customer_id FROM subscriptions) LEFT JOIN revenue USING (t, customer_id)
), steps AS (
    SELECT t, r AS a, lead(r) OVER w AS b, coalesce(max(r) OVER w, 0) > 0 AS seen
    FROM everyone WINDOW w AS (PARTITION BY customer_id ORDER BY t)
), months AS (
    SELECT t, sum(a) AS opening,
           coalesce(sum(b) FILTER (a = 0 AND NOT seen), 0) AS fresh,
           coalesce(sum(b) FILTER (a = 0 AND seen), 0) AS back,
           coalesce(sum(b - a) FILTER (a <> 0 AND b > a), 0) AS more,
           coalesce(sum(b - a) FILTER (b <> 0 AND b < a), 0) AS less,
           coalesce(-sum(a) FILTER (a <> 0 AND b = 0), 0) AS lost, sum(b) AS closing
    FROM steps WHERE b IS NOT NULL GROUP BY t
)
SELECT t::DATE AS month, opening, fresh AS new, back AS reactivated, more AS expansion, less AS contraction,
       lost AS churned, closing, CASE WHEN opening <> 0 THEN (closing - fresh - back)::DOUBLE / opening::DOUBLE END AS net_retention
FROM months
