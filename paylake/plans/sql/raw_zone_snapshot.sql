-- raw_zone_snapshot: the expected result, stated in DuckDB SQL over the raw ledger tables.
SELECT 'payment_methods' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM payment_methods
UNION ALL
SELECT 'banks' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM banks
UNION ALL
SELECT 'failure_codes' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM failure_codes
UNION ALL
SELECT 'merchants' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM merchants
UNION ALL
SELECT 'customers' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM customers
UNION ALL
SELECT 'payment_intents' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM payment_intents
UNION ALL
SELECT 'payment_transactions' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM payment_transactions
UNION ALL
SELECT 'payment_attempts' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM payment_attempts
UNION ALL
SELECT 'refunds' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM refunds
UNION ALL
SELECT 'settlements' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM settlements
