-- check_currency: the expected result, stated in DuckDB SQL over the raw ledger tables.
WITH tx AS (
    SELECT * FROM payment_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC) = 1
)
SELECT 'payment_transactions' AS table_name, t.transaction_id AS key_value, t.currency,
       CASE m.merchant_country
        WHEN 'United States' THEN 'USD' WHEN 'United Kingdom' THEN 'GBP'
        WHEN 'Germany' THEN 'EUR' WHEN 'India' THEN 'INR' WHEN 'Australia' THEN 'AUD'
        WHEN 'Singapore' THEN 'SGD' WHEN 'Japan' THEN 'JPY' END AS expected_currency
FROM tx t JOIN merchants m USING (merchant_id)
WHERE t.currency IS DISTINCT FROM (CASE m.merchant_country
        WHEN 'United States' THEN 'USD' WHEN 'United Kingdom' THEN 'GBP'
        WHEN 'Germany' THEN 'EUR' WHEN 'India' THEN 'INR' WHEN 'Australia' THEN 'AUD'
        WHEN 'Singapore' THEN 'SGD' WHEN 'Japan' THEN 'JPY' END)
