-- star_enrich_optional: the expected result, stated in DuckDB SQL over the raw ledger tables.
WITH tx AS (
    SELECT * FROM payment_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC) = 1
),
att AS (
    SELECT * FROM payment_attempts
    QUALIFY row_number() OVER (PARTITION BY attempt_id ORDER BY created_at) = 1
)
SELECT a.attempt_id, a.transaction_id, a.gateway_provider, a.attempt_status, a.failure_code,
       t.bank_id, b.bank_name, b.bank_type, b.country AS bank_country,
       f.failure_category, f.failure_description, f.is_retryable
FROM att a
LEFT JOIN tx t ON a.transaction_id = t.transaction_id
LEFT JOIN banks b ON t.bank_id = b.bank_id
LEFT JOIN failure_codes f ON a.failure_code = f.failure_code
