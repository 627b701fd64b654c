-- weekend_vs_weekday: the expected result, stated in DuckDB SQL over the raw ledger tables.
WITH tx AS (
    SELECT * FROM payment_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC) = 1
),
g AS (
    SELECT CASE WHEN isodow(CAST(transaction_timestamp AS DATE)) IN (6, 7) THEN 'Weekend' ELSE 'Weekday' END AS day_type,
           count(*) AS total, count(*) FILTER (WHERE transaction_status = 'SUCCESS') AS ok
    FROM tx GROUP BY 1
)
SELECT day_type, CAST(total AS BIGINT) AS total_transactions, CASE WHEN (total) = 0 THEN NULL ELSE CAST((20000 * (ok) + (total)) // (2 * (total)) AS DOUBLE) / 100 END AS success_rate_pct
FROM g
