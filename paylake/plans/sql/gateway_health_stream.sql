-- gateway_health_stream: the expected result, stated in DuckDB SQL over the raw ledger tables.
WITH att AS (
    SELECT * FROM payment_attempts
    QUALIFY row_number() OVER (PARTITION BY attempt_id ORDER BY created_at) = 1
),
g AS (
    SELECT gateway_provider, date_trunc('hour', attempted_at) AS window_start, count(*) AS attempts,
           count(*) FILTER (WHERE attempt_status = 'SUCCESS') AS successes,
           count(*) FILTER (WHERE attempt_status = 'TIMEOUT') AS timeouts
    FROM att GROUP BY 1, 2
)
SELECT gateway_provider, window_start, window_start + INTERVAL 1 HOUR AS window_end,
       CAST(attempts AS BIGINT) AS attempts, CAST(successes AS BIGINT) AS successes, CAST(timeouts AS BIGINT) AS timeouts,
       CASE WHEN (attempts) = 0 THEN NULL ELSE CAST((20000 * (successes) + (attempts)) // (2 * (attempts)) AS DOUBLE) / 100 END AS success_rate_pct, CASE WHEN (attempts) = 0 THEN NULL ELSE CAST((20000 * (timeouts) + (attempts)) // (2 * (attempts)) AS DOUBLE) / 100 END AS timeout_rate_pct
FROM g
