-- transaction_attempts: the expected result, stated in DuckDB SQL over the raw ledger tables.
WITH tx AS (
    SELECT * FROM payment_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC) = 1
),
att AS (
    SELECT * FROM payment_attempts
    QUALIFY row_number() OVER (PARTITION BY attempt_id ORDER BY created_at) = 1
)
SELECT t.transaction_id, a.attempt_id, t.amount, t.transaction_status, a.attempt_status,
       a.gateway_provider, a.attempted_at
FROM tx t JOIN att a ON t.transaction_id = a.transaction_id
