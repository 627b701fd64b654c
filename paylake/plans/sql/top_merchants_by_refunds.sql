-- top_merchants_by_refunds: the expected result, stated in DuckDB SQL over the raw ledger tables.
SELECT m.merchant_name, m.merchant_category, CAST(count(*) AS BIGINT) AS refund_count,
       CAST(sum(r.refund_amount) AS DECIMAL(22,2)) AS total_refunded
FROM refunds r JOIN merchants m USING (merchant_id)
GROUP BY m.merchant_name, m.merchant_category
ORDER BY refund_count DESC, total_refunded DESC NULLS LAST, merchant_name, merchant_category
LIMIT 5
