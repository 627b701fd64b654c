-- settlement_delay: the expected result, stated in DuckDB SQL over the raw ledger tables.
WITH st AS (
    SELECT *, settlement_date - settlement_period_end AS delay
    FROM settlements WHERE settlement_status = 'SETTLED'
)
SELECT CASE WHEN (count(delay)) = 0 THEN NULL ELSE CAST((2 * 10 * (sum(delay)) + (count(delay))) // (2 * (count(delay))) AS DOUBLE) / 10 END AS avg_settlement_delay_days
FROM st
