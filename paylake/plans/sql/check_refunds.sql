-- check_refunds: the expected result, stated in DuckDB SQL over the raw ledger tables.
WITH tx AS (
    SELECT * FROM payment_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC) = 1
),
multi AS (SELECT transaction_id FROM refunds GROUP BY transaction_id HAVING count(*) > 1)
SELECT 'refunds' AS table_name, 'refund_target_not_success' AS rule, r.refund_id AS key_value
FROM refunds r LEFT JOIN tx t USING (transaction_id)
WHERE t.transaction_status IS NULL OR t.transaction_status <> 'SUCCESS'
UNION ALL
SELECT 'refunds', 'refund_amount_mismatch', r.refund_id
FROM refunds r JOIN tx t USING (transaction_id)
WHERE t.amount IS NOT NULL AND r.refund_amount <> t.amount
UNION ALL
SELECT 'refunds', 'refund_not_unique', r.refund_id
FROM refunds r WHERE r.transaction_id IN (SELECT transaction_id FROM multi)
