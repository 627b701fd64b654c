-- check_primary_key: the expected result, stated in DuckDB SQL over the raw ledger tables.
SELECT 'payment_methods' AS table_name, CASE WHEN payment_method_id IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS rule, payment_method_id AS key_value,
       CAST(count(*) AS BIGINT) AS occurrences
FROM payment_methods GROUP BY payment_method_id HAVING count(*) > 1 OR payment_method_id IS NULL
UNION ALL
SELECT 'banks' AS table_name, CASE WHEN bank_id IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS rule, bank_id AS key_value,
       CAST(count(*) AS BIGINT) AS occurrences
FROM banks GROUP BY bank_id HAVING count(*) > 1 OR bank_id IS NULL
UNION ALL
SELECT 'failure_codes' AS table_name, CASE WHEN failure_code IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS rule, failure_code AS key_value,
       CAST(count(*) AS BIGINT) AS occurrences
FROM failure_codes GROUP BY failure_code HAVING count(*) > 1 OR failure_code IS NULL
UNION ALL
SELECT 'merchants' AS table_name, CASE WHEN merchant_id IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS rule, merchant_id AS key_value,
       CAST(count(*) AS BIGINT) AS occurrences
FROM merchants GROUP BY merchant_id HAVING count(*) > 1 OR merchant_id IS NULL
UNION ALL
SELECT 'customers' AS table_name, CASE WHEN customer_id IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS rule, customer_id AS key_value,
       CAST(count(*) AS BIGINT) AS occurrences
FROM customers GROUP BY customer_id HAVING count(*) > 1 OR customer_id IS NULL
UNION ALL
SELECT 'payment_intents' AS table_name, CASE WHEN payment_intent_id IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS rule, payment_intent_id AS key_value,
       CAST(count(*) AS BIGINT) AS occurrences
FROM payment_intents GROUP BY payment_intent_id HAVING count(*) > 1 OR payment_intent_id IS NULL
UNION ALL
SELECT 'payment_transactions' AS table_name, CASE WHEN transaction_id IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS rule, transaction_id AS key_value,
       CAST(count(*) AS BIGINT) AS occurrences
FROM payment_transactions GROUP BY transaction_id HAVING count(*) > 1 OR transaction_id IS NULL
UNION ALL
SELECT 'payment_attempts' AS table_name, CASE WHEN attempt_id IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS rule, attempt_id AS key_value,
       CAST(count(*) AS BIGINT) AS occurrences
FROM payment_attempts GROUP BY attempt_id HAVING count(*) > 1 OR attempt_id IS NULL
UNION ALL
SELECT 'refunds' AS table_name, CASE WHEN refund_id IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS rule, refund_id AS key_value,
       CAST(count(*) AS BIGINT) AS occurrences
FROM refunds GROUP BY refund_id HAVING count(*) > 1 OR refund_id IS NULL
UNION ALL
SELECT 'settlements' AS table_name, CASE WHEN settlement_id IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS rule, settlement_id AS key_value,
       CAST(count(*) AS BIGINT) AS occurrences
FROM settlements GROUP BY settlement_id HAVING count(*) > 1 OR settlement_id IS NULL
