-- success_by_method: the expected result, stated in DuckDB SQL over the raw ledger tables.
WITH tx AS (
    SELECT * FROM payment_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC) = 1
),
g AS (
    SELECT pm.method_name, count(*) AS total, count(*) FILTER (WHERE t.transaction_status = 'SUCCESS') AS ok
    FROM tx t JOIN payment_methods pm USING (payment_method_id) GROUP BY pm.method_name
)
SELECT method_name, CAST(total AS BIGINT) AS total_transactions, CAST(ok AS BIGINT) AS successful,
       CASE WHEN (total) = 0 THEN NULL ELSE CAST((20000 * (ok) + (total)) // (2 * (total)) AS DOUBLE) / 100 END AS success_rate_pct
FROM g
