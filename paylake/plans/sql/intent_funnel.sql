-- intent_funnel: the expected result, stated in DuckDB SQL over the raw ledger tables.
WITH tx AS (
    SELECT * FROM payment_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC) = 1
),
per AS (SELECT payment_intent_id, bool_or(transaction_status = 'SUCCESS') AS any_ok FROM tx GROUP BY payment_intent_id),
g AS (
    SELECT i.merchant_id, CAST(date_trunc('month', CAST(i.created_at AS DATE)) AS DATE) AS month,
           count(*) AS created, count(p.any_ok) AS with_transaction,
           count(*) FILTER (WHERE p.any_ok) AS succeeded,
           count(*) FILTER (WHERE i.intent_status = 'EXPIRED') AS expired,
           count(*) FILTER (WHERE i.intent_status = 'CANCELLED') AS cancelled
    FROM payment_intents i LEFT JOIN per p USING (payment_intent_id)
    GROUP BY 1, 2
)
SELECT merchant_id, month, CAST(created AS BIGINT) AS created, CAST(with_transaction AS BIGINT) AS with_transaction,
       CAST(succeeded AS BIGINT) AS succeeded, CAST(expired AS BIGINT) AS expired, CAST(cancelled AS BIGINT) AS cancelled,
       CASE WHEN (created) = 0 THEN NULL ELSE CAST((20000 * (succeeded) + (created)) // (2 * (created)) AS DOUBLE) / 100 END AS conversion_pct
FROM g
