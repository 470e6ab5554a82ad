-- uses models
-- Monthly purchase cohorts and the share of members ordering k months later.
, active AS (
    SELECT DISTINCT c.customer_unique_id AS person,
           CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month
    FROM stg_orders o JOIN stg_customers c ON o.customer_id = c.customer_id
    WHERE o.order_purchase_timestamp IS NOT NULL AND c.customer_unique_id IS NOT NULL),
cohorts AS (SELECT person, min(month) AS cohort_month FROM active GROUP BY person),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month),
offsets AS (
    SELECT c.cohort_month,
           CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS month_offset,
           count(*) AS active_customers
    FROM active a JOIN cohorts c ON a.person = c.person
    GROUP BY 1, 2)
SELECT o.cohort_month, o.month_offset, o.active_customers, s.cohort_size,
       CAST(o.active_customers AS DOUBLE) / s.cohort_size AS retention
FROM offsets o JOIN sizes s ON o.cohort_month = s.cohort_month
