-- fact_transactions: the expected result, stated in DuckDB SQL over the raw ledger tables.
WITH tx AS (
    SELECT * FROM payment_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC) = 1
)
SELECT t.transaction_id, t.payment_intent_id, t.merchant_id, t.customer_id, t.payment_method_id, t.bank_id,
       t.amount, t.currency, t.transaction_status, i.intent_status, t.transaction_timestamp, t.completed_at,
       CAST(epoch_us(t.completed_at) // 1000000 - epoch_us(t.transaction_timestamp) // 1000000 AS BIGINT) AS processing_time_seconds,
       CAST(t.transaction_timestamp AS DATE) AS transaction_date,
       CAST(strftime(CAST(t.transaction_timestamp AS DATE), '%Y%m%d') AS INTEGER) AS date_key
FROM tx t LEFT JOIN payment_intents i USING (payment_intent_id)
