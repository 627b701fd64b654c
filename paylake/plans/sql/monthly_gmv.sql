-- monthly_gmv: the expected result, stated in DuckDB SQL over the raw ledger tables.
WITH tx AS (
    SELECT * FROM payment_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC) = 1
)
SELECT CAST(year(CAST(transaction_timestamp AS DATE)) AS INTEGER) AS year,
       monthname(CAST(transaction_timestamp AS DATE)) AS month_name,
       CAST(sum(amount) AS DECIMAL(22,2)) AS gmv_usd
FROM tx WHERE transaction_status = 'SUCCESS' AND currency = 'USD'
GROUP BY 1, 2
