-- gateway_retry_rate: the expected result, stated in DuckDB SQL over the raw ledger tables.
WITH att AS (
    SELECT * FROM payment_attempts
    QUALIFY row_number() OVER (PARTITION BY attempt_id ORDER BY created_at) = 1
),
per_tx AS (SELECT transaction_id, count(*) AS n FROM att GROUP BY transaction_id)
SELECT CASE WHEN (count(*)) = 0 THEN NULL ELSE CAST((20000 * (count(*) FILTER (WHERE n > 1)) + (count(*))) // (2 * (count(*))) AS DOUBLE) / 100 END AS gateway_retry_rate_pct
FROM per_tx
