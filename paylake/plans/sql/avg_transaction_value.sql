-- avg_transaction_value: the expected result, stated in DuckDB SQL over the raw ledger tables.
WITH tx AS (
    SELECT * FROM payment_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC) = 1
)
SELECT currency, CASE WHEN (count(amount)) = 0 THEN NULL ELSE CAST(CAST((2 * CAST((sum(amount)) * 100 AS HUGEINT) + (count(amount))) // (2 * (count(amount))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(16,2)) END AS avg_transaction_value
FROM tx WHERE transaction_status = 'SUCCESS'
GROUP BY currency
