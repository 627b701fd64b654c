-- take_rate: the expected result, stated in DuckDB SQL over the raw ledger tables.
WITH st AS (
    SELECT s.*, CASE m.merchant_country
        WHEN 'United States' THEN 'USD' WHEN 'United Kingdom' THEN 'GBP'
        WHEN 'Germany' THEN 'EUR' WHEN 'India' THEN 'INR' WHEN 'Australia' THEN 'AUD'
        WHEN 'Singapore' THEN 'SGD' WHEN 'Japan' THEN 'JPY' END AS currency
    FROM settlements s LEFT JOIN merchants m USING (merchant_id)
    WHERE s.settlement_status = 'SETTLED'
),
c AS (
    SELECT currency, CAST(sum(platform_fee) * 100 AS HUGEINT) AS fee_c,
           CAST(sum(gross_payment_amount) * 100 AS HUGEINT) AS gross_c
    FROM st GROUP BY currency
)
SELECT currency,
       CASE WHEN gross_c > 0 THEN CAST((20000 * fee_c + gross_c) // (2 * gross_c) AS DOUBLE) / 100 END AS take_rate_pct
FROM c
