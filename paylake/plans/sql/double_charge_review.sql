-- double_charge_review: the expected result, stated in DuckDB SQL over the raw ledger tables.
WITH tx AS (
    SELECT * FROM payment_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC) = 1
),
charges AS (
    SELECT *, coalesce(transaction_timestamp > lag(transaction_timestamp) OVER same + INTERVAL 30 MINUTE, true) AS opens
    FROM tx WHERE transaction_status = 'SUCCESS'
    WINDOW same AS (PARTITION BY customer_id, merchant_id, currency, amount
                    ORDER BY transaction_timestamp, transaction_id)
),
numbered AS (
    SELECT *, count_if(opens) OVER (PARTITION BY customer_id, merchant_id, currency, amount
                                    ORDER BY transaction_timestamp, transaction_id ROWS UNBOUNDED PRECEDING) AS series
    FROM charges
),
returned AS (
    SELECT transaction_id, sum(refund_amount) AS returned
    FROM refunds WHERE refund_status = 'PROCESSED' GROUP BY transaction_id
)
SELECT arg_min(n.transaction_id, (n.transaction_timestamp, n.transaction_id)) AS first_transaction_id,
       n.customer_id, n.merchant_id, n.currency, n.amount,
       min(n.transaction_timestamp) AS first_charged_at, max(n.transaction_timestamp) AS last_charged_at,
       count(*) AS charge_count, count(DISTINCT n.payment_intent_id) AS intent_count,
       coalesce(sum(r.returned), 0) AS refunded_amount,
       greatest(n.amount * (count(*) - 1) - coalesce(sum(r.returned), 0), 0) AS amount_to_return
FROM numbered n
LEFT JOIN returned r ON n.transaction_id = r.transaction_id
GROUP BY n.customer_id, n.merchant_id, n.currency, n.amount, n.series
HAVING count(*) >= 2
