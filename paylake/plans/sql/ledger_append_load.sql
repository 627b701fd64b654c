-- ledger_append_load: the expected result, stated in DuckDB SQL over the raw ledger tables.
SELECT 1 AS load_order, 'payment_methods' AS table_name, CAST(count(*) AS BIGINT) AS rows_appended, CAST(count(*) AS BIGINT) AS rows_after FROM payment_methods
UNION ALL
SELECT 2 AS load_order, 'banks' AS table_name, CAST(count(*) AS BIGINT) AS rows_appended, CAST(count(*) AS BIGINT) AS rows_after FROM banks
UNION ALL
SELECT 3 AS load_order, 'failure_codes' AS table_name, CAST(count(*) AS BIGINT) AS rows_appended, CAST(count(*) AS BIGINT) AS rows_after FROM failure_codes
UNION ALL
SELECT 4 AS load_order, 'merchants' AS table_name, CAST(count(*) AS BIGINT) AS rows_appended, CAST(count(*) AS BIGINT) AS rows_after FROM merchants
UNION ALL
SELECT 5 AS load_order, 'customers' AS table_name, CAST(count(*) AS BIGINT) AS rows_appended, CAST(count(*) AS BIGINT) AS rows_after FROM customers
UNION ALL
SELECT 6 AS load_order, 'payment_intents' AS table_name, CAST(count(*) AS BIGINT) AS rows_appended, CAST(count(*) AS BIGINT) AS rows_after FROM payment_intents
UNION ALL
SELECT 7 AS load_order, 'payment_transactions' AS table_name, CAST(count(*) AS BIGINT) AS rows_appended, CAST(count(*) AS BIGINT) AS rows_after FROM payment_transactions
UNION ALL
SELECT 8 AS load_order, 'payment_attempts' AS table_name, CAST(count(*) AS BIGINT) AS rows_appended, CAST(count(*) AS BIGINT) AS rows_after FROM payment_attempts
UNION ALL
SELECT 9 AS load_order, 'refunds' AS table_name, CAST(count(*) AS BIGINT) AS rows_appended, CAST(count(*) AS BIGINT) AS rows_after FROM refunds
UNION ALL
SELECT 10 AS load_order, 'settlements' AS table_name, CAST(count(*) AS BIGINT) AS rows_appended, CAST(count(*) AS BIGINT) AS rows_after FROM settlements
