-- failure_category_distribution: the expected result, stated in DuckDB SQL over the raw ledger tables.
WITH att AS (
    SELECT * FROM payment_attempts
    QUALIFY row_number() OVER (PARTITION BY attempt_id ORDER BY created_at) = 1
),
b AS (
    SELECT f.* FROM att a JOIN failure_codes f USING (failure_code)
    WHERE a.attempt_status IN ('FAILED', 'TIMEOUT')
)
, g AS (SELECT failure_category, count(*) AS n FROM b GROUP BY failure_category)
SELECT failure_category, CAST(n AS BIGINT) AS failure_count, CASE WHEN (sum(n) OVER ()) = 0 THEN NULL ELSE CAST((20000 * (n) + (sum(n) OVER ())) // (2 * (sum(n) OVER ())) AS DOUBLE) / 100 END AS pct_of_total
FROM g
