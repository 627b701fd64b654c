-- check_failure_code: the expected result, stated in DuckDB SQL over the raw ledger tables.
WITH att AS (
    SELECT * FROM payment_attempts
    QUALIFY row_number() OVER (PARTITION BY attempt_id ORDER BY created_at) = 1
)
SELECT 'payment_attempts' AS table_name,
       CASE WHEN attempt_status = 'SUCCESS' AND failure_code IS NOT NULL THEN 'success_with_code'
            ELSE 'failure_without_code' END AS rule,
       attempt_id AS key_value
FROM att
WHERE (attempt_status = 'SUCCESS' AND failure_code IS NOT NULL)
   OR (attempt_status IN ('FAILED', 'TIMEOUT') AND failure_code IS NULL)
