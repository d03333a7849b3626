SELECT DISTINCT ON (ticket_id)
       t.row_no, ticket_id, c.customer_id, created.ts AS created_at, resolved.ts AS resolved_at,
       replace(lower(category), ' ', '_') AS category, lower(channel) AS channel, agent_id,
       lower(resolution) AS resolution, CAST(parsed_number AS INT) AS satisfaction, upper(country) AS country
FROM trimmed_tickets t
JOIN canonicalize_customer_id c ON c.row_no = t.row_no
JOIN ticket_times created ON created.row_no = t.row_no AND created.field = 'call_tickets.created_at'
JOIN ticket_times resolved ON resolved.row_no = t.row_no AND resolved.field = 'call_tickets.resolved_at'
JOIN parsed_numbers n ON n.row_no = t.row_no AND n.field = 'call_tickets.satisfaction'
ORDER BY ticket_id, t.row_no DESC
