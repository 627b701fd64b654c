-- star_enrich: the expected result, stated in DuckDB SQL over the raw ledger tables.
WITH tx AS (
    SELECT * FROM payment_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC) = 1
)
SELECT t.transaction_id, t.amount, t.currency, t.transaction_status,
       CAST(t.transaction_timestamp AS DATE) AS transaction_date,
       t.merchant_id, m.merchant_name, m.merchant_category, m.merchant_country, m.risk_tier,
       t.customer_id, c.customer_country, c.customer_segment,
       t.payment_method_id, pm.method_name, pm.method_group,
       CAST(year(CAST(t.transaction_timestamp AS DATE)) AS INTEGER) AS year,
       CAST(month(CAST(t.transaction_timestamp AS DATE)) AS INTEGER) AS month,
       dayname(CAST(t.transaction_timestamp AS DATE)) AS day_name,
       isodow(CAST(t.transaction_timestamp AS DATE)) IN (6, 7) AS is_weekend
FROM tx t
JOIN merchants m ON t.merchant_id = m.merchant_id
JOIN customers c ON t.customer_id = c.customer_id
JOIN payment_methods pm ON t.payment_method_id = pm.payment_method_id
