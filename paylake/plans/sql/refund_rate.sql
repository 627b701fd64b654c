-- refund_rate: the expected result, stated in DuckDB SQL over the raw ledger tables.
WITH tx AS (
    SELECT * FROM payment_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC) = 1
)
SELECT CASE WHEN ((SELECT count(*) FROM tx WHERE transaction_status = 'SUCCESS')) = 0 THEN NULL ELSE CAST((20000 * ((SELECT count(*) FROM refunds)) + ((SELECT count(*) FROM tx WHERE transaction_status = 'SUCCESS'))) // (2 * ((SELECT count(*) FROM tx WHERE transaction_status = 'SUCCESS'))) AS DOUBLE) / 100 END AS refund_rate_pct
