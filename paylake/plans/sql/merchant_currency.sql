-- merchant_currency: the expected result, stated in DuckDB SQL over the raw ledger tables.
SELECT merchant_id, merchant_country, CASE merchant_country
        WHEN 'United States' THEN 'USD' WHEN 'United Kingdom' THEN 'GBP'
        WHEN 'Germany' THEN 'EUR' WHEN 'India' THEN 'INR' WHEN 'Australia' THEN 'AUD'
        WHEN 'Singapore' THEN 'SGD' WHEN 'Japan' THEN 'JPY' END AS currency
FROM merchants
