-- Share of subscriptions still running per plan and duration on 2027-01-01 (DuckDB dialect).
WITH lasted AS (
    SELECT plan_id,
           coalesce(end_date <= TIMESTAMP '2027-01-01', false) AS gone,
           greatest(0, date_sub('day', start_date, CASE WHEN end_date <= TIMESTAMP '2027-01-01' THEN end_date ELSE TIMESTAMP '2027-01-01' END)) AS days
    FROM subscriptions
    WHERE start_date <= TIMESTAMP '2027-01-01'
), ends AS (
    SELECT plan_id, days, count(*) AS ended FROM lasted WHERE gone GROUP BY plan_id, days
), risks AS (
    SELECT e.plan_id, e.days, e.ended, count(*) AS at_risk
    FROM ends e JOIN lasted l ON l.plan_id = e.plan_id AND l.days >= e.days
    GROUP BY ALL
)
SELECT plan_id, days AS duration_days, at_risk, ended,
       product(1 - ended / at_risk) OVER (PARTITION BY plan_id ORDER BY days) AS survival
FROM risks
