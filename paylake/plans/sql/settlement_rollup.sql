-- settlement_rollup: the expected result, stated in DuckDB SQL over the raw ledger tables.
WITH tx AS (
    SELECT * FROM payment_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC) = 1
),
r AS (
    SELECT merchant_id, currency, CAST(date_trunc('month', CAST(completed_at AS DATE)) AS DATE) AS settlement_period_start,
           count(*) AS n, sum(amount) AS gross
    FROM tx WHERE transaction_status = 'SUCCESS' AND completed_at IS NOT NULL
    GROUP BY 1, 2, 3
), rr AS (
    SELECT *, round(gross * 0.02, 2) AS fee FROM r
), rt AS (
    SELECT *, round(fee * 0.18, 2) AS tax FROM rr
)
SELECT merchant_id, currency, settlement_period_start, CAST(last_day(settlement_period_start) AS DATE) AS settlement_period_end,
       CAST(n AS BIGINT) AS transaction_count, CAST(gross AS DECIMAL(14,2)) AS gross_payment_amount,
       CAST(fee AS DECIMAL(14,2)) AS platform_fee, CAST(tax AS DECIMAL(14,2)) AS tax_amount,
       CAST(gross - fee - tax AS DECIMAL(14,2)) AS net_settlement_amount
FROM rt
