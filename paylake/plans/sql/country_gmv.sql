-- country_gmv: the expected result, stated in DuckDB SQL over the raw ledger tables.
WITH tx AS (
    SELECT * FROM payment_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC) = 1
)
SELECT 'India' AS country, 'INR' AS currency, CAST(sum(amount) AS DECIMAL(22,2)) AS gmv
FROM tx WHERE transaction_status = 'SUCCESS' AND currency = 'INR'
