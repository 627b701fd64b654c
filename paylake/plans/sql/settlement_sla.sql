-- settlement_sla: the expected result, stated in DuckDB SQL over the raw ledger tables.
WITH st AS (
    SELECT *, settlement_date - settlement_period_end AS delay
    FROM settlements WHERE settlement_status = 'SETTLED'
)
SELECT CASE WHEN (count(*)) = 0 THEN NULL ELSE CAST((20000 * (count(*) FILTER (WHERE delay <= 3)) + (count(*))) // (2 * (count(*))) AS DOUBLE) / 100 END AS sla_compliance_pct
FROM st
