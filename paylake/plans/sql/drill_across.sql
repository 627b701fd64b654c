-- drill_across: the expected result, stated in DuckDB SQL over the raw ledger tables.
WITH tx AS (
    SELECT * FROM payment_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC) = 1
),
att AS (
    SELECT * FROM payment_attempts
    QUALIFY row_number() OVER (PARTITION BY attempt_id ORDER BY created_at) = 1
),
amounts AS (SELECT merchant_id, sum(amount) AS total_amount FROM tx WHERE transaction_status = 'SUCCESS' GROUP BY merchant_id),
attempts AS (
    SELECT t.merchant_id, count(*) AS total_attempts
    FROM att a JOIN tx t ON a.transaction_id = t.transaction_id GROUP BY t.merchant_id
)
SELECT m.merchant_id, m.merchant_name, CAST(x.total_amount AS DECIMAL(22,2)) AS total_amount,
       CAST(y.total_attempts AS BIGINT) AS total_attempts
FROM amounts x JOIN attempts y USING (merchant_id) JOIN merchants m USING (merchant_id)
