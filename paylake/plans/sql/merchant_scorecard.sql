-- merchant_scorecard: the expected result, stated in DuckDB SQL over the raw ledger tables.
WITH tx AS (
    SELECT * FROM payment_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC) = 1
),
t AS (
    SELECT merchant_id, count(*) AS total, count(*) FILTER (WHERE transaction_status = 'SUCCESS') AS ok, sum(amount) FILTER (WHERE transaction_status = 'SUCCESS') AS gmv
    FROM tx GROUP BY merchant_id
),
r AS (SELECT merchant_id, count(*) AS n FROM refunds GROUP BY merchant_id),
s AS (
    SELECT merchant_id, sum(settlement_date - settlement_period_end) AS ds, count(*) AS dn
    FROM settlements WHERE settlement_status = 'SETTLED' AND settlement_date IS NOT NULL GROUP BY merchant_id
)
SELECT m.merchant_id, m.merchant_name, m.merchant_country,
       CAST(coalesce(t.total, 0) AS BIGINT) AS total_transactions, CAST(coalesce(t.ok, 0) AS BIGINT) AS successful,
       CASE WHEN (coalesce(t.total, 0)) = 0 THEN NULL ELSE CAST((20000 * (coalesce(t.ok, 0)) + (coalesce(t.total, 0))) // (2 * (coalesce(t.total, 0))) AS DOUBLE) / 100 END AS success_rate_pct,
       CAST(coalesce(t.gmv, 0) AS DECIMAL(22,2)) AS gmv,
       CAST(coalesce(r.n, 0) AS BIGINT) AS refund_count,
       CASE WHEN (coalesce(t.ok, 0)) = 0 THEN NULL ELSE CAST((20000 * (coalesce(r.n, 0)) + (coalesce(t.ok, 0))) // (2 * (coalesce(t.ok, 0))) AS DOUBLE) / 100 END AS refund_rate_pct,
       CASE WHEN (coalesce(s.dn, 0)) = 0 THEN NULL ELSE CAST((2 * 10 * (s.ds) + (coalesce(s.dn, 0))) // (2 * (coalesce(s.dn, 0))) AS DOUBLE) / 10 END AS avg_settlement_delay_days
FROM merchants m LEFT JOIN t USING (merchant_id) LEFT JOIN r USING (merchant_id) LEFT JOIN s USING (merchant_id)
