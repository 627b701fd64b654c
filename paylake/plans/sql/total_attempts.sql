-- total_attempts: the expected result, stated in DuckDB SQL over the raw ledger tables.
SELECT CAST(count(DISTINCT attempt_id) AS BIGINT) AS total_attempts
FROM payment_attempts
