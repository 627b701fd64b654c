-- merchant_success_rate: the expected result, stated in DuckDB SQL over the raw ledger tables.
WITH tx AS (
    SELECT * FROM payment_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC) = 1
),
g AS (
    SELECT m.merchant_name, m.merchant_category, count(*) AS total, count(*) FILTER (WHERE t.transaction_status = 'SUCCESS') AS ok
    FROM tx t JOIN merchants m USING (merchant_id)
    GROUP BY m.merchant_name, m.merchant_category
)
SELECT merchant_name, merchant_category, CAST(total AS BIGINT) AS total_transactions,
       CASE WHEN (total) = 0 THEN NULL ELSE CAST((20000 * (ok) + (total)) // (2 * (total)) AS DOUBLE) / 100 END AS success_rate_pct
FROM g
