SELECT * FROM enrich_customers
