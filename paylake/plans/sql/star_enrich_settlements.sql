-- star_enrich_settlements: the expected result, stated in DuckDB SQL over the raw ledger tables.
SELECT s.settlement_id, s.settlement_period_start, s.settlement_period_end, s.settlement_date,
       s.gross_payment_amount, s.platform_fee, s.tax_amount, s.net_settlement_amount, s.settlement_status,
       s.settlement_date - s.settlement_period_end AS settlement_delay_days,
       CASE m.merchant_country
           WHEN 'United States' THEN 'USD' WHEN 'United Kingdom' THEN 'GBP' WHEN 'Germany' THEN 'EUR'
           WHEN 'India' THEN 'INR' WHEN 'Australia' THEN 'AUD' WHEN 'Singapore' THEN 'SGD'
           WHEN 'Japan' THEN 'JPY' END AS currency,
       m.merchant_id, m.merchant_name, m.merchant_category, m.merchant_country, m.risk_tier,
       CAST(year(s.settlement_date) AS INTEGER) AS year, CAST(month(s.settlement_date) AS INTEGER) AS month,
       dayname(s.settlement_date) AS day_name, isodow(s.settlement_date) IN (6, 7) AS is_weekend
FROM settlements s
JOIN merchants m ON s.merchant_id = m.merchant_id
WHERE s.settlement_date IS NOT NULL
