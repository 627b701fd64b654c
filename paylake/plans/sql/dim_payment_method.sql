-- dim_payment_method: the expected result, stated in DuckDB SQL over the raw ledger tables.
SELECT payment_method_id, method_name, method_group
FROM payment_methods
