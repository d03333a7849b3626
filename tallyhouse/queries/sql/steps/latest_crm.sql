SELECT DISTINCT ON (customer_id) * FROM build_crm WHERE customer_id IS NOT NULL ORDER BY customer_id, row_no DESC
