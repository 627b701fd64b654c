-- monthly_revenue: the expected result, stated in DuckDB SQL over the raw ledger tables.
WITH st AS (
    SELECT s.*, CASE m.merchant_country
        WHEN 'United States' THEN 'USD' WHEN 'United Kingdom' THEN 'GBP'
        WHEN 'Germany' THEN 'EUR' WHEN 'India' THEN 'INR' WHEN 'Australia' THEN 'AUD'
        WHEN 'Singapore' THEN 'SGD' WHEN 'Japan' THEN 'JPY' END AS currency
    FROM settlements s LEFT JOIN merchants m USING (merchant_id)
    WHERE s.settlement_status = 'SETTLED' AND s.settlement_date IS NOT NULL
)
SELECT currency, CAST(year(settlement_date) AS INTEGER) AS year, monthname(settlement_date) AS month_name,
       CAST(sum(platform_fee) AS DECIMAL(24,2)) AS platform_revenue,
       CAST(sum(net_settlement_amount) AS DECIMAL(24,2)) AS merchant_payouts,
       CAST(sum(gross_payment_amount) AS DECIMAL(24,2)) AS gross_volume
FROM st GROUP BY 1, 2, 3
