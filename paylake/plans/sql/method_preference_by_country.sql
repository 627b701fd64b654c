-- method_preference_by_country: the expected result, stated in DuckDB SQL over the raw ledger tables.
WITH tx AS (
    SELECT * FROM payment_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC) = 1
),
g AS (
    SELECT m.merchant_country, pm.method_name, count(*) AS n
    FROM tx JOIN merchants m USING (merchant_id) JOIN payment_methods pm USING (payment_method_id)
    GROUP BY m.merchant_country, pm.method_name
)
SELECT merchant_country, method_name, CAST(n AS BIGINT) AS transaction_count,
       CASE WHEN (sum(n) OVER (PARTITION BY merchant_country)) = 0 THEN NULL ELSE CAST((20000 * (n) + (sum(n) OVER (PARTITION BY merchant_country))) // (2 * (sum(n) OVER (PARTITION BY merchant_country))) AS DOUBLE) / 100 END AS pct_of_country
FROM g
