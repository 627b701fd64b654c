-- intent_outcome: the expected result, stated in DuckDB SQL over the raw ledger tables.
WITH tx AS (
    SELECT * FROM payment_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC) = 1
),
win AS (
    SELECT * FROM tx WHERE transaction_status = 'SUCCESS'
    QUALIFY row_number() OVER (PARTITION BY payment_intent_id ORDER BY transaction_timestamp, transaction_id) = 1
),
g AS (
    SELECT payment_intent_id, count(*) AS n, bool_or(transaction_status = 'SUCCESS') AS any_ok FROM tx GROUP BY payment_intent_id
)
SELECT g.payment_intent_id, CAST(g.n AS BIGINT) AS transaction_count,
       CASE WHEN g.any_ok THEN 'SUCCEEDED' ELSE 'FAILED' END AS outcome,
       w.transaction_id AS winning_transaction_id, w.amount AS winning_amount,
       w.completed_at AS winning_completed_at
FROM g LEFT JOIN win w USING (payment_intent_id)
