-- customer_retention: the expected result, stated in DuckDB SQL over the raw ledger tables.
WITH tx AS (
    SELECT * FROM payment_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC) = 1
),
active AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('month', transaction_timestamp) AS DATE) AS month
    FROM tx WHERE transaction_status = 'SUCCESS'
),
cohorts AS (
    SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY customer_id
),
sizes AS (
    SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month
),
grid AS (
    SELECT cohort_month, cohort_size, CAST(unnest(generate_series(
               cohort_month, (SELECT max(month) FROM active), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM sizes
)
SELECT g.cohort_month, CAST(date_diff('month', g.cohort_month, g.month) AS INTEGER) AS months_since,
       g.cohort_size, count(a.customer_id) AS active_customers,
       (count(a.customer_id) * 20000 + g.cohort_size) // (2 * g.cohort_size) / 100.0 AS retention_pct
FROM grid g
LEFT JOIN (SELECT * FROM active JOIN cohorts USING (customer_id)) a
       ON a.cohort_month = g.cohort_month AND a.month = g.month
GROUP BY g.cohort_month, g.cohort_size, g.month
