-- total_payment_volume: the expected result, stated in DuckDB SQL over the raw ledger tables.
SELECT CAST(count(DISTINCT transaction_id) AS BIGINT) AS total_payment_volume
FROM payment_transactions
