-- first_attempt_success_rate: the expected result, stated in DuckDB SQL over the raw ledger tables.
WITH att AS (
    SELECT * FROM payment_attempts
    QUALIFY row_number() OVER (PARTITION BY attempt_id ORDER BY created_at) = 1
),
first AS (
    SELECT * FROM att
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY attempted_at, attempt_id) = 1
)
SELECT CASE WHEN (count(*)) = 0 THEN NULL ELSE CAST((20000 * (count(*) FILTER (WHERE attempt_status = 'SUCCESS')) + (count(*))) // (2 * (count(*))) AS DOUBLE) / 100 END AS first_attempt_success_rate_pct
FROM first
