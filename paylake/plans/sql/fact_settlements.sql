-- fact_settlements: the expected result, stated in DuckDB SQL over the raw ledger tables.
SELECT s.settlement_id, s.merchant_id, s.settlement_period_start, s.settlement_period_end, s.settlement_date,
       s.gross_payment_amount, s.refund_deductions, s.chargeback_deductions, s.platform_fee, s.tax_amount,
       s.net_settlement_amount, s.settlement_status,
       CAST(s.settlement_date - s.settlement_period_end AS INTEGER) AS settlement_delay_days,
       CAST(strftime(s.settlement_date, '%Y%m%d') AS INTEGER) AS date_key,
       CASE m.merchant_country
        WHEN 'United States' THEN 'USD' WHEN 'United Kingdom' THEN 'GBP'
        WHEN 'Germany' THEN 'EUR' WHEN 'India' THEN 'INR' WHEN 'Australia' THEN 'AUD'
        WHEN 'Singapore' THEN 'SGD' WHEN 'Japan' THEN 'JPY' END AS currency
FROM settlements s LEFT JOIN merchants m USING (merchant_id)
