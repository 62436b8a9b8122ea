-- Subscription changes per normalised type and plan pair, with plan names (DuckDB dialect).
WITH names AS (SELECT plan_id, MIN(plan_name) AS plan_name FROM plans GROUP BY plan_id)
SELECT lower(trim(h.change_type)) AS change_type, h.old_plan_id, o.plan_name AS old_plan_name,
       h.new_plan_id, n.plan_name AS new_plan_name,
       CAST(COUNT(*) AS BIGINT) AS changes, CAST(COUNT(DISTINCT h.customer_id) AS BIGINT) AS customers
FROM subscription_history h
LEFT JOIN names o ON o.plan_id = h.old_plan_id
LEFT JOIN names n ON n.plan_id = h.new_plan_id
GROUP BY lower(trim(h.change_type)), h.old_plan_id, o.plan_name, h.new_plan_id, n.plan_name
