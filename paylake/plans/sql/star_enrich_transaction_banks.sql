-- star_enrich_transaction_banks: the expected result, stated in DuckDB SQL over the raw ledger tables.
WITH tx AS (
    SELECT * FROM payment_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC) = 1
)
SELECT t.transaction_id, t.merchant_id, t.payment_method_id, t.amount, t.currency, t.transaction_status,
       t.bank_id, b.bank_name, b.bank_type, b.country AS bank_country
FROM tx t
LEFT JOIN banks b ON t.bank_id = b.bank_id
