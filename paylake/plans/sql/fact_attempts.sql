-- fact_attempts: the expected result, stated in DuckDB SQL over the raw ledger tables.
WITH tx AS (
    SELECT * FROM payment_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC) = 1
),
att AS (
    SELECT * FROM payment_attempts
    QUALIFY row_number() OVER (PARTITION BY attempt_id ORDER BY created_at) = 1
)
SELECT a.attempt_id, a.transaction_id, t.payment_intent_id, t.merchant_id, t.customer_id, t.payment_method_id,
       t.bank_id, a.gateway_provider, a.attempt_status, a.failure_code, a.latency_ms, t.currency, a.attempted_at,
       CAST(a.attempted_at AS DATE) AS attempt_date, CAST(strftime(CAST(a.attempted_at AS DATE), '%Y%m%d') AS INTEGER) AS date_key
FROM att a LEFT JOIN tx t USING (transaction_id)
