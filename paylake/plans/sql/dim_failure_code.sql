-- dim_failure_code: the expected result, stated in DuckDB SQL over the raw ledger tables.
SELECT failure_code, failure_category, failure_description, is_retryable
FROM failure_codes
