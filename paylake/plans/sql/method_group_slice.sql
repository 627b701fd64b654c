-- method_group_slice: the expected result, stated in DuckDB SQL over the raw ledger tables.
WITH tx AS (
    SELECT * FROM payment_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC) = 1
)
SELECT t.transaction_id, t.payment_method_id, pm.method_name, t.amount, t.currency, t.transaction_status
FROM tx t JOIN payment_methods pm USING (payment_method_id)
WHERE pm.method_group = 'CARD'
