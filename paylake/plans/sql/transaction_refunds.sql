-- transaction_refunds: the expected result, stated in DuckDB SQL over the raw ledger tables.
WITH tx AS (
    SELECT * FROM payment_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC) = 1
)
SELECT t.transaction_id, t.amount, t.transaction_status, r.refund_id, r.refund_amount,
       r.refund_status, r.refund_reason
FROM tx t LEFT JOIN refunds r ON t.transaction_id = r.transaction_id
