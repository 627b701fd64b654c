-- top_merchants_by_gmv: the expected result, stated in DuckDB SQL over the raw ledger tables.
WITH tx AS (
    SELECT * FROM payment_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC) = 1
),
g AS (
    SELECT t.currency, m.merchant_name, CAST(sum(t.amount) AS DECIMAL(22,2)) AS gmv
    FROM tx t JOIN merchants m USING (merchant_id) WHERE t.transaction_status = 'SUCCESS'
    GROUP BY t.currency, m.merchant_name
)
SELECT currency, rank, merchant_name, gmv FROM (
    SELECT currency, CAST(row_number() OVER (PARTITION BY currency ORDER BY gmv DESC, merchant_name) AS INTEGER) AS rank,
           merchant_name, gmv
    FROM g
) WHERE rank <= 5
