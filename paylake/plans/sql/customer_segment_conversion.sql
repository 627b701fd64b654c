-- customer_segment_conversion: the expected result, stated in DuckDB SQL over the raw ledger tables.
WITH tx AS (
    SELECT * FROM payment_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC) = 1
),
pi AS (
    SELECT customer_id, payment_intent_id, count(*) AS n, count(*) FILTER (WHERE transaction_status = 'SUCCESS') AS ok
    FROM tx GROUP BY customer_id, payment_intent_id
),
g AS (
    SELECT c.customer_segment, c.customer_country, sum(pi.n) AS total, sum(pi.ok) AS ok, count(*) AS intents,
           count(*) FILTER (WHERE pi.n > 1) AS retried
    FROM pi JOIN customers c USING (customer_id)
    GROUP BY c.customer_segment, c.customer_country
)
SELECT customer_segment, customer_country, CAST(total AS BIGINT) AS total_transactions,
       CASE WHEN (total) = 0 THEN NULL ELSE CAST((20000 * (ok) + (total)) // (2 * (total)) AS DOUBLE) / 100 END AS success_rate_pct, CAST(intents AS BIGINT) AS intents,
       CASE WHEN (intents) = 0 THEN NULL ELSE CAST((20000 * (retried) + (intents)) // (2 * (intents)) AS DOUBLE) / 100 END AS retry_rate_pct
FROM g
