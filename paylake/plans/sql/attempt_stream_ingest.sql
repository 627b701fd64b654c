-- attempt_stream_ingest: the expected result, stated in DuckDB SQL over the raw ledger tables.
WITH att AS (
    SELECT * FROM payment_attempts
    QUALIFY row_number() OVER (PARTITION BY attempt_id ORDER BY created_at) = 1
)
SELECT attempt_id, transaction_id, gateway_provider, attempt_status, failure_code, latency_ms, attempted_at, created_at
FROM att
