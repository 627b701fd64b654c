-- settlement_delay_by_merchant: the expected result, stated in DuckDB SQL over the raw ledger tables.
WITH g AS (
    SELECT m.merchant_name, m.merchant_category, count(*) AS n,
           sum(s.settlement_date - s.settlement_period_end) AS ds, count(s.settlement_date - s.settlement_period_end) AS dn,
           max(s.settlement_date - s.settlement_period_end) AS mx
    FROM settlements s JOIN merchants m USING (merchant_id)
    WHERE s.settlement_status = 'SETTLED'
    GROUP BY m.merchant_name, m.merchant_category
)
SELECT merchant_name, merchant_category, CAST(n AS BIGINT) AS total_settlements,
       CASE WHEN (dn) = 0 THEN NULL ELSE CAST((2 * 10 * (ds) + (dn)) // (2 * (dn)) AS DOUBLE) / 10 END AS avg_delay_days, CAST(mx AS INTEGER) AS max_delay_days
FROM g
ORDER BY avg_delay_days DESC NULLS LAST, merchant_name, merchant_category
LIMIT 10
