-- dropoff_rate: the expected result, stated in DuckDB SQL over the raw ledger tables.
WITH pairs AS (
    SELECT DISTINCT t.payment_intent_id, i.intent_status
    FROM payment_transactions t LEFT JOIN payment_intents i USING (payment_intent_id)
)
SELECT CASE WHEN (count(*)) = 0 THEN NULL ELSE CAST((20000 * (count(*) FILTER (WHERE intent_status = 'FAILED')) + (count(*))) // (2 * (count(*))) AS DOUBLE) / 100 END AS dropoff_rate_pct
FROM pairs
