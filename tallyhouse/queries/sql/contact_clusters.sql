WITH RECURSIVE contacts AS (
    SELECT customer_id, 'email ' || lower(email) AS contact FROM build_crm
    UNION SELECT customer_id, 'phone ' || nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') FROM build_crm
), genuine AS (
    SELECT * FROM contacts WHERE customer_id IS NOT NULL AND contact IS NOT NULL QUALIFY count(*) OVER (PARTITION BY contact) <= 20
), reachable AS (
    SELECT customer_id, customer_id AS member FROM build_customers
    UNION
    SELECT r.customer_id, other.customer_id
    FROM reachable r JOIN genuine own ON own.customer_id = r.member JOIN genuine other ON other.contact = own.contact
)
SELECT customer_id, min(member) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY ALL
