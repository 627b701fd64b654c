-- retry_summary: the expected result, stated in DuckDB SQL over the raw ledger tables.
WITH tx AS (
    SELECT * FROM payment_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC) = 1
),
per_intent AS (SELECT payment_intent_id, count(*) AS n FROM tx GROUP BY payment_intent_id)
SELECT CASE WHEN (count(*)) = 0 THEN NULL ELSE CAST((20000 * (count(*) FILTER (WHERE n > 1)) + (count(*))) // (2 * (count(*))) AS DOUBLE) / 100 END AS retry_rate_pct,
       CASE WHEN (count(*)) = 0 THEN NULL ELSE CAST((2 * 100 * (sum(n)) + (count(*))) // (2 * (count(*))) AS DOUBLE) / 100 END AS avg_transactions_per_intent
FROM per_intent
