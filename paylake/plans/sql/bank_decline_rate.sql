-- bank_decline_rate: the expected result, stated in DuckDB SQL over the raw ledger tables.
WITH tx AS (
    SELECT * FROM payment_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC) = 1
),
att AS (
    SELECT * FROM payment_attempts
    QUALIFY row_number() OVER (PARTITION BY attempt_id ORDER BY created_at) = 1
),
g AS (
    SELECT b.bank_name, b.country AS bank_country, count(*) AS total, count(*) FILTER (WHERE a.attempt_status IN ('FAILED', 'TIMEOUT')) AS bad
    FROM att a JOIN tx t USING (transaction_id) JOIN banks b ON t.bank_id = b.bank_id
    GROUP BY b.bank_name, b.country
)
SELECT bank_name, bank_country, CAST(total AS BIGINT) AS total_attempts, CASE WHEN (total) = 0 THEN NULL ELSE CAST((20000 * (bad) + (total)) // (2 * (total)) AS DOUBLE) / 100 END AS decline_rate_pct
FROM g
