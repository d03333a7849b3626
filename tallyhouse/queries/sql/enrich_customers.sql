SELECT c.*, email, phone, nps_score, churn_risk, assigned_exec, last_contact
FROM build_customers c LEFT JOIN latest_crm USING (customer_id)
