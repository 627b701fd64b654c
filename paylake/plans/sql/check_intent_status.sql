-- check_intent_status: the expected result, stated in DuckDB SQL over the raw ledger tables.
WITH tx AS (
    SELECT * FROM payment_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC) = 1
),
d AS (
    SELECT payment_intent_id, CASE WHEN bool_or(transaction_status = 'SUCCESS') THEN 'SUCCEEDED' ELSE 'FAILED' END AS derived_status
    FROM tx GROUP BY payment_intent_id
)
SELECT 'payment_intents' AS table_name, 'intent_status_mismatch' AS rule, i.payment_intent_id AS key_value,
       i.intent_status AS stored_status, d.derived_status
FROM payment_intents i JOIN d USING (payment_intent_id)
WHERE i.intent_status IN ('SUCCEEDED', 'FAILED') AND i.intent_status <> d.derived_status
