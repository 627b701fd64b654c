-- method_comparison: the expected result, stated in DuckDB SQL over the raw ledger tables.
WITH tx AS (
    SELECT * FROM payment_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC) = 1
),
g AS (
    SELECT pm.method_name, count(*) AS total, count(*) FILTER (WHERE t.transaction_status = 'SUCCESS') AS ok,
           sum(t.amount) FILTER (WHERE t.transaction_status = 'SUCCESS') AS ok_sum, count(t.amount) FILTER (WHERE t.transaction_status = 'SUCCESS') AS ok_n
    FROM tx t JOIN merchants m USING (merchant_id) JOIN payment_methods pm USING (payment_method_id)
    WHERE m.merchant_country = 'India' AND pm.method_name IN ('UPI', 'CREDIT_CARD')
    GROUP BY pm.method_name
)
SELECT method_name, CAST(total AS BIGINT) AS total_transactions, CAST(ok AS BIGINT) AS successful,
       CASE WHEN (total) = 0 THEN NULL ELSE CAST((20000 * (ok) + (total)) // (2 * (total)) AS DOUBLE) / 100 END AS success_rate_pct, CASE WHEN (ok_n) = 0 THEN NULL ELSE CAST(CAST((2 * CAST((ok_sum) * 100 AS HUGEINT) + (ok_n)) // (2 * (ok_n)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(16,2)) END AS avg_successful_amount
FROM g
