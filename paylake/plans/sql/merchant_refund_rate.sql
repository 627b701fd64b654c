-- merchant_refund_rate: the expected result, stated in DuckDB SQL over the raw ledger tables.
WITH tx AS (
    SELECT * FROM payment_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC) = 1
),
succ AS (SELECT merchant_id, count(*) AS n FROM tx WHERE transaction_status = 'SUCCESS' GROUP BY merchant_id),
rf AS (SELECT merchant_id, count(*) AS n FROM refunds GROUP BY merchant_id)
SELECT m.merchant_id, m.merchant_name, m.merchant_category, CAST(s.n AS BIGINT) AS total_successful,
       CAST(coalesce(r.n, 0) AS BIGINT) AS total_refunds, CASE WHEN (s.n) = 0 THEN NULL ELSE CAST((20000 * (coalesce(r.n, 0)) + (s.n)) // (2 * (s.n)) AS DOUBLE) / 100 END AS refund_rate_pct
FROM succ s JOIN merchants m USING (merchant_id) LEFT JOIN rf r USING (merchant_id)
