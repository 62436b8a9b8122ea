-- Share of subscriptions with an end date, per plan (DuckDB dialect).
SELECT s.plan_id, p.plan_name, CAST(COUNT(*) AS BIGINT) AS subscriptions,
       CAST(COUNT(*) FILTER (WHERE s.end_date IS NOT NULL) AS BIGINT) AS ended,
       (COUNT(*) FILTER (WHERE s.end_date IS NOT NULL))::DOUBLE / COUNT(*) AS churn_rate
FROM subscriptions s
LEFT JOIN (SELECT plan_id, MIN(plan_name) AS plan_name FROM plans GROUP BY plan_id) p ON p.plan_id = s.plan_id
GROUP BY s.plan_id, p.plan_name
