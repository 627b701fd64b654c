-- total_intents: the expected result, stated in DuckDB SQL over the raw ledger tables.
SELECT CAST(count(DISTINCT payment_intent_id) AS BIGINT) AS total_intents
FROM payment_transactions
