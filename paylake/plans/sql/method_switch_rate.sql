-- method_switch_rate: the expected result, stated in DuckDB SQL over the raw ledger tables.
WITH tx AS (
    SELECT * FROM payment_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC) = 1
),
per_intent AS (
    SELECT payment_intent_id, count(*) AS n, count(DISTINCT payment_method_id) AS m
    FROM tx GROUP BY payment_intent_id HAVING count(*) > 1
)
SELECT CASE WHEN (count(*)) = 0 THEN NULL ELSE CAST((20000 * (count(*) FILTER (WHERE m > 1)) + (count(*))) // (2 * (count(*))) AS DOUBLE) / 100 END AS method_switch_rate_pct
FROM per_intent
