-- fraud_refund_rate: the expected result, stated in DuckDB SQL over the raw ledger tables.
SELECT CASE WHEN (count(*)) = 0 THEN NULL ELSE CAST((20000 * (count(*) FILTER (WHERE refund_reason = 'FRAUD')) + (count(*))) // (2 * (count(*))) AS DOUBLE) / 100 END AS fraud_refund_rate_pct
FROM refunds
