-- settlement_reconciliation: the expected result, stated in DuckDB SQL over the raw ledger tables.
WITH tx AS (
    SELECT * FROM payment_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC) = 1
),
rec AS (
    SELECT merchant_id, CAST(date_trunc('month', CAST(completed_at AS DATE)) AS DATE) AS settlement_period_start,
           sum(amount) AS recomputed_gross
    FROM tx WHERE transaction_status = 'SUCCESS' AND completed_at IS NOT NULL GROUP BY 1, 2
),
sto AS (
    SELECT merchant_id, CAST(date_trunc('month', settlement_period_start) AS DATE) AS settlement_period_start,
           settlement_id, gross_payment_amount AS stored_gross
    FROM settlements
),
j AS (
    SELECT coalesce(s.merchant_id, r.merchant_id) AS merchant_id,
           coalesce(s.settlement_period_start, r.settlement_period_start) AS settlement_period_start,
           s.settlement_id, s.stored_gross, CAST(coalesce(r.recomputed_gross, 0) AS DECIMAL(22,2)) AS recomputed_gross
    FROM sto s FULL OUTER JOIN rec r
      ON s.merchant_id = r.merchant_id AND s.settlement_period_start = r.settlement_period_start
)
SELECT merchant_id, settlement_period_start, settlement_id, stored_gross, recomputed_gross,
       CAST(coalesce(stored_gross, 0) - recomputed_gross AS DECIMAL(23,2)) AS difference,
       coalesce(stored_gross, 0) - recomputed_gross = 0 AS matched
FROM j
