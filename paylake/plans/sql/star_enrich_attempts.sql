-- star_enrich_attempts: the expected result, stated in DuckDB SQL over the raw ledger tables.
WITH tx AS (
    SELECT * FROM payment_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC) = 1
),
att AS (
    SELECT * FROM payment_attempts
    QUALIFY row_number() OVER (PARTITION BY attempt_id ORDER BY created_at) = 1
)
SELECT a.attempt_id, a.transaction_id, a.gateway_provider, a.attempt_status, a.failure_code, a.latency_ms,
       t.currency, CAST(a.attempted_at AS DATE) AS attempt_date,
       m.merchant_id, m.merchant_name, m.merchant_category, m.merchant_country, m.risk_tier,
       c.customer_id, c.customer_country, c.customer_segment,
       pm.payment_method_id, pm.method_name, pm.method_group,
       CAST(year(a.attempted_at) AS INTEGER) AS year, CAST(month(a.attempted_at) AS INTEGER) AS month,
       dayname(a.attempted_at) AS day_name, isodow(a.attempted_at) IN (6, 7) AS is_weekend
FROM att a
JOIN tx t ON a.transaction_id = t.transaction_id
JOIN merchants m ON t.merchant_id = m.merchant_id
JOIN customers c ON t.customer_id = c.customer_id
JOIN payment_methods pm ON t.payment_method_id = pm.payment_method_id
