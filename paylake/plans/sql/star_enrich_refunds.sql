-- star_enrich_refunds: the expected result, stated in DuckDB SQL over the raw ledger tables.
SELECT r.refund_id, r.transaction_id, r.refund_amount, r.currency, r.refund_status, r.refund_reason,
       CAST(r.refund_timestamp AS DATE) AS refund_date,
       m.merchant_id, m.merchant_name, m.merchant_category, m.merchant_country, m.risk_tier,
       CAST(year(r.refund_timestamp) AS INTEGER) AS year, CAST(month(r.refund_timestamp) AS INTEGER) AS month,
       dayname(r.refund_timestamp) AS day_name, isodow(r.refund_timestamp) IN (6, 7) AS is_weekend
FROM refunds r
JOIN merchants m ON r.merchant_id = m.merchant_id
