-- settlement_net_of_deductions: the expected result, stated in DuckDB SQL over the raw ledger tables.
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
),
rf AS (
    SELECT merchant_id, currency, CAST(date_trunc('month', CAST(processed_at AS DATE)) AS DATE) AS settlement_period_start,
           sum(refund_amount) AS refunds
    FROM refunds WHERE refund_status = 'PROCESSED' AND processed_at IS NOT NULL
    GROUP BY 1, 2, 3
),
j AS (
    SELECT coalesce(a.merchant_id, b.merchant_id) AS merchant_id, coalesce(a.currency, b.currency) AS currency,
           coalesce(a.settlement_period_start, b.settlement_period_start) AS settlement_period_start,
           coalesce(a.gross, 0) AS gross, coalesce(b.refunds, 0) AS refunds,
           coalesce(a.fee, 0) AS fee, coalesce(a.tax, 0) AS tax
    FROM rt a FULL OUTER JOIN rf b
      ON a.merchant_id = b.merchant_id AND a.currency = b.currency AND a.settlement_period_start = b.settlement_period_start
)
SELECT merchant_id, currency, settlement_period_start, CAST(gross AS DECIMAL(14,2)) AS gross_payment_amount,
       CAST(refunds AS DECIMAL(14,2)) AS refund_deductions, CAST(0 AS DECIMAL(14,2)) AS chargeback_deductions,
       CAST(fee AS DECIMAL(14,2)) AS platform_fee, CAST(tax AS DECIMAL(14,2)) AS tax_amount,
       CAST(gross - refunds - fee - tax AS DECIMAL(14,2)) AS net_settlement_amount
FROM j
