-- merchant_statement: the expected result, stated in DuckDB SQL over the raw ledger tables.
WITH tx AS (
    SELECT * FROM payment_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC) = 1
),
paid AS (
    SELECT s.*, CASE m.merchant_country
           WHEN 'United States' THEN 'USD' WHEN 'United Kingdom' THEN 'GBP' WHEN 'Germany' THEN 'EUR'
           WHEN 'India' THEN 'INR' WHEN 'Australia' THEN 'AUD' WHEN 'Singapore' THEN 'SGD'
           WHEN 'Japan' THEN 'JPY' END AS currency
    FROM settlements s
    LEFT JOIN merchants m ON s.merchant_id = m.merchant_id
    WHERE s.settlement_status = 'SETTLED' AND s.settlement_date IS NOT NULL
),
entries AS (
    SELECT merchant_id, currency, completed_at AS entry_at, 'PAYMENT' AS entry_type,
           transaction_id AS reference_id, amount
    FROM tx WHERE transaction_status = 'SUCCESS' AND completed_at IS NOT NULL
    UNION ALL
    SELECT merchant_id, currency, processed_at, 'REFUND', refund_id, -refund_amount
    FROM refunds WHERE refund_status = 'PROCESSED' AND processed_at IS NOT NULL
    UNION ALL
    SELECT merchant_id, currency, CAST(settlement_date AS TIMESTAMP), 'FEE', settlement_id, -platform_fee FROM paid
    UNION ALL
    SELECT merchant_id, currency, CAST(settlement_date AS TIMESTAMP), 'TAX', settlement_id, -tax_amount FROM paid
    UNION ALL
    SELECT merchant_id, currency, CAST(settlement_date AS TIMESTAMP), 'CHARGEBACK', settlement_id,
           -chargeback_deductions FROM paid
    UNION ALL
    SELECT merchant_id, currency, CAST(settlement_date AS TIMESTAMP), 'PAYOUT', settlement_id,
           -net_settlement_amount FROM paid
)
SELECT merchant_id, currency, entry_at, entry_type, reference_id, amount,
       sum(amount) OVER (PARTITION BY merchant_id, currency ORDER BY entry_at, entry_type, reference_id
                         ROWS UNBOUNDED PRECEDING) AS balance
FROM entries
WHERE amount <> 0
