-- settlement_lines: the expected result, stated in DuckDB SQL over the raw ledger tables.
WITH tx AS (
    SELECT * FROM payment_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC) = 1
),
l AS (
    SELECT transaction_id, merchant_id, currency, date_trunc('month', CAST(completed_at AS DATE)) AS settlement_period_start,
           amount AS gross_amount, round(amount * 0.02, 2) AS fee_amount
    FROM tx WHERE transaction_status = 'SUCCESS' AND completed_at IS NOT NULL
)
SELECT transaction_id, merchant_id, currency, CAST(settlement_period_start AS DATE) AS settlement_period_start,
       CAST(gross_amount AS DECIMAL(12,2)) AS gross_amount, CAST(fee_amount AS DECIMAL(12,2)) AS fee_amount,
       CAST(round(fee_amount * 0.18, 2) AS DECIMAL(12,2)) AS tax_amount,
       CAST(gross_amount - fee_amount - round(fee_amount * 0.18, 2) AS DECIMAL(12,2)) AS net_amount
FROM l
