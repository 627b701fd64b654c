-- dim_customer: the expected result, stated in DuckDB SQL over the raw ledger tables.
SELECT customer_id, customer_city, customer_state, customer_country, customer_segment
FROM customers
