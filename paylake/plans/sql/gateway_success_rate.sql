-- gateway_success_rate: the expected result, stated in DuckDB SQL over the raw ledger tables.
WITH att AS (
    SELECT * FROM payment_attempts
    QUALIFY row_number() OVER (PARTITION BY attempt_id ORDER BY created_at) = 1
),
g AS (
    SELECT gateway_provider, count(*) AS total_attempts,
           count(*) FILTER (WHERE attempt_status = 'SUCCESS') AS successful,
           count(*) FILTER (WHERE attempt_status = 'TIMEOUT') AS timeouts
    FROM att GROUP BY gateway_provider
)
SELECT gateway_provider, CAST(total_attempts AS BIGINT) AS total_attempts,
       CAST(successful AS BIGINT) AS successful, CASE WHEN (total_attempts) = 0 THEN NULL ELSE CAST((20000 * (successful) + (total_attempts)) // (2 * (total_attempts)) AS DOUBLE) / 100 END AS success_rate_pct
FROM g
