-- gateway_failover_rate: the expected result, stated in DuckDB SQL over the raw ledger tables.
WITH att AS (
    SELECT * FROM payment_attempts
    QUALIFY row_number() OVER (PARTITION BY attempt_id ORDER BY created_at) = 1
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY attempted_at, attempt_id) AS n FROM att
),
p AS (
    SELECT a.gateway_provider AS first_gateway, b.gateway_provider AS retry_gateway, b.attempt_status AS second_status
    FROM r a JOIN r b ON a.transaction_id = b.transaction_id AND a.n = 1 AND b.n = 2
    WHERE a.attempt_status IN ('FAILED', 'TIMEOUT') AND a.gateway_provider <> b.gateway_provider
)
SELECT first_gateway, retry_gateway, CAST(count(*) AS BIGINT) AS failovers,
       CAST(count(*) FILTER (WHERE second_status = 'SUCCESS') AS BIGINT) AS recovered,
       CASE WHEN (count(*)) = 0 THEN NULL ELSE CAST((20000 * (count(*) FILTER (WHERE second_status = 'SUCCESS')) + (count(*))) // (2 * (count(*))) AS DOUBLE) / 100 END AS recovery_rate_pct
FROM p GROUP BY first_gateway, retry_gateway
