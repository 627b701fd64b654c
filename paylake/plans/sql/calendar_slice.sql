-- calendar_slice: the expected result, stated in DuckDB SQL over the raw ledger tables.
WITH tx AS (
    SELECT * FROM payment_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC) = 1
)
SELECT transaction_id, payment_intent_id, merchant_id, amount, currency, transaction_status,
       CAST(transaction_timestamp AS DATE) AS transaction_date,
       CAST(strftime(CAST(transaction_timestamp AS DATE), '%Y%m%d') AS INTEGER) AS date_key
FROM tx
WHERE year(CAST(transaction_timestamp AS DATE)) = 2024 AND month(CAST(transaction_timestamp AS DATE)) = 7
