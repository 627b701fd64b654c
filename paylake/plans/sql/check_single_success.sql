-- check_single_success: the expected result, stated in DuckDB SQL over the raw ledger tables.
WITH tx AS (
    SELECT * FROM payment_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC) = 1
)
SELECT 'payment_transactions' AS table_name, 'multiple_success' AS rule, payment_intent_id AS key_value,
       CAST(count(*) AS BIGINT) AS success_count
FROM tx WHERE transaction_status = 'SUCCESS'
GROUP BY payment_intent_id HAVING count(*) > 1
