-- settlement_line_audit: the expected result, stated in DuckDB SQL over the raw ledger tables.
WITH lines AS (
    SELECT settlement_id, transaction_id, any_value(gross_amount) AS gross_amount
    FROM settlement_transactions GROUP BY settlement_id, transaction_id
),
tx AS (
    SELECT * FROM payment_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC) = 1
),
met AS (
    SELECT l.settlement_id, l.transaction_id, l.gross_amount, t.transaction_id AS tx_id, t.transaction_status,
           t.merchant_id, CAST(t.completed_at AS DATE) AS completed_on, t.amount, s.settlement_id AS known_id,
           s.merchant_id AS settled_merchant, s.settlement_period_start, s.settlement_period_end
    FROM lines l
    LEFT JOIN tx t ON l.transaction_id = t.transaction_id
    LEFT JOIN settlements s ON l.settlement_id = s.settlement_id
),
findings AS (
    SELECT 'unknown_settlement' AS finding, settlement_id, transaction_id, NULL AS difference FROM met WHERE known_id IS NULL
    UNION ALL
    SELECT 'unknown_transaction', settlement_id, transaction_id, NULL FROM met WHERE tx_id IS NULL
    UNION ALL
    SELECT 'not_successful', settlement_id, transaction_id, NULL FROM met WHERE transaction_status <> 'SUCCESS'
    UNION ALL
    SELECT 'other_merchant', settlement_id, transaction_id, NULL FROM met WHERE merchant_id <> settled_merchant
    UNION ALL
    SELECT 'outside_period', settlement_id, transaction_id, NULL FROM met
    WHERE completed_on < settlement_period_start OR completed_on > settlement_period_end
    UNION ALL
    SELECT 'amount_differs', settlement_id, transaction_id, gross_amount - amount FROM met WHERE gross_amount <> amount
    UNION ALL
    SELECT 'settled_twice', settlement_id, transaction_id, NULL FROM lines
    WHERE transaction_id IN (SELECT transaction_id FROM lines GROUP BY transaction_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'unsettled', NULL, transaction_id, NULL FROM tx
    WHERE transaction_status = 'SUCCESS' AND completed_at IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM lines l WHERE l.transaction_id = tx.transaction_id)
    UNION ALL
    SELECT 'gross_differs', s.settlement_id, NULL, s.gross_payment_amount - coalesce(sum(l.gross_amount), 0)
    FROM settlements s LEFT JOIN lines l ON s.settlement_id = l.settlement_id
    GROUP BY s.settlement_id, s.gross_payment_amount
    HAVING s.gross_payment_amount <> coalesce(sum(l.gross_amount), 0)
)
SELECT finding, settlement_id, transaction_id, CAST(difference AS DECIMAL(23, 2)) AS difference FROM findings
