-- transaction_upsert: the expected result, stated in DuckDB SQL over the raw ledger tables.
WITH tx AS (
    SELECT * FROM payment_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC) = 1
)
SELECT transaction_id, payment_intent_id, merchant_id, customer_id, payment_method_id, bank_id, amount, currency,
       transaction_status, transaction_timestamp, completed_at, created_at, updated_at
FROM tx
