-- fraud_refunds_by_country: the expected result, stated in DuckDB SQL over the raw ledger tables.
SELECT m.merchant_country, CAST(count(*) AS BIGINT) AS fraud_refunds,
       CAST(sum(r.refund_amount) AS DECIMAL(22,2)) AS fraud_refund_amount
FROM refunds r JOIN merchants m USING (merchant_id)
WHERE r.refund_reason = 'FRAUD'
GROUP BY m.merchant_country
