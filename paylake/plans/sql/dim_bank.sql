-- dim_bank: the expected result, stated in DuckDB SQL over the raw ledger tables.
SELECT bank_id, bank_name, bank_type, country AS bank_country
FROM banks
