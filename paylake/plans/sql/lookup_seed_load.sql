-- lookup_seed_load: the expected result, stated in DuckDB SQL over the raw ledger tables.
SELECT DISTINCT 'payment_methods' AS table_name, payment_method_id AS key_value, true AS inserted FROM payment_methods WHERE payment_method_id IS NOT NULL
UNION ALL
SELECT DISTINCT 'banks' AS table_name, bank_id AS key_value, true AS inserted FROM banks WHERE bank_id IS NOT NULL
UNION ALL
SELECT DISTINCT 'failure_codes' AS table_name, failure_code AS key_value, true AS inserted FROM failure_codes WHERE failure_code IS NOT NULL
