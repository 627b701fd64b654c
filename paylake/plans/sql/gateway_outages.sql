-- gateway_outages: the expected result, stated in DuckDB SQL over the raw ledger tables.
WITH att AS (
    SELECT * FROM payment_attempts
    QUALIFY row_number() OVER (PARTITION BY attempt_id ORDER BY created_at) = 1
),
counted AS (
    SELECT *, count_if(attempt_status = 'SUCCESS') OVER (
               PARTITION BY gateway_provider ORDER BY attempted_at, attempt_id ROWS UNBOUNDED PRECEDING) AS successes
    FROM att
)
SELECT f.gateway_provider, arg_min(f.attempt_id, (f.attempted_at, f.attempt_id)) AS first_attempt_id,
       min(f.attempted_at) AS started_at, max(f.attempted_at) AS ended_at, count(*) AS failures,
       count_if(f.attempt_status = 'TIMEOUT') AS timeouts, count(DISTINCT f.transaction_id) AS transactions,
       any_value(s.attempted_at) AS recovered_at
FROM counted f
LEFT JOIN counted s ON s.gateway_provider = f.gateway_provider AND s.attempt_status = 'SUCCESS'
                   AND s.successes = f.successes + 1
WHERE f.attempt_status IN ('FAILED', 'TIMEOUT')
GROUP BY f.gateway_provider, f.successes
HAVING count(*) >= 5
