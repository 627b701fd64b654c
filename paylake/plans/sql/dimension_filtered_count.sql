-- dimension_filtered_count: the expected result, stated in DuckDB SQL over the raw ledger tables.
WITH tx AS (
    SELECT * FROM payment_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC) = 1
)
SELECT 'India' AS merchant_country, CAST(count(*) AS BIGINT) AS transaction_count
FROM tx WHERE merchant_id IN (SELECT merchant_id FROM merchants WHERE merchant_country = 'India')
