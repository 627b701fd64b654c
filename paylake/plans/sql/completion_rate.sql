-- completion_rate: the expected result, stated in DuckDB SQL over the raw ledger tables.
WITH tx AS (
    SELECT * FROM payment_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC) = 1
),
per_intent AS (
    SELECT payment_intent_id, bool_or(transaction_status = 'SUCCESS') AS any_ok
    FROM tx WHERE payment_intent_id IS NOT NULL GROUP BY payment_intent_id
)
SELECT CASE WHEN (count(*)) = 0 THEN NULL ELSE CAST((20000 * (count(*) FILTER (WHERE any_ok)) + (count(*))) // (2 * (count(*))) AS DOUBLE) / 100 END AS completion_rate_pct
FROM per_intent
