-- Ticket measures per customer id found in support_tickets (DuckDB dialect).
SELECT customer_id,
       CAST(COUNT(*) AS BIGINT) AS ticket_count,
       CAST(COUNT(*) FILTER (WHERE priority = 'high') AS BIGINT) AS high_priority_tickets,
       SUM(resolution_time_hours)::DOUBLE / NULLIF(COUNT(resolution_time_hours), 0) AS avg_resolution_time
FROM support_tickets
GROUP BY customer_id
