-- success_rate: the expected result, stated in DuckDB SQL over the raw ledger tables.
WITH tx AS (
    SELECT * FROM payment_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC) = 1
)
SELECT CASE WHEN (count(*)) = 0 THEN NULL ELSE CAST((20000 * (count(*) FILTER (WHERE transaction_status = 'SUCCESS')) + (count(*))) // (2 * (count(*))) AS DOUBLE) / 100 END AS success_rate_pct
FROM tx
