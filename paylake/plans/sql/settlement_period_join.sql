-- settlement_period_join: the expected result, stated in DuckDB SQL over the raw ledger tables.
WITH tx AS (
    SELECT * FROM payment_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC) = 1
)
SELECT s.settlement_id, t.transaction_id, t.merchant_id, CAST(t.transaction_timestamp AS DATE) AS transaction_date,
       t.transaction_status, t.amount
FROM settlements s JOIN tx t
  ON s.merchant_id = t.merchant_id
 AND CAST(t.transaction_timestamp AS DATE) BETWEEN s.settlement_period_start AND s.settlement_period_end
