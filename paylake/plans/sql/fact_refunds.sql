-- fact_refunds: the expected result, stated in DuckDB SQL over the raw ledger tables.
SELECT refund_id, transaction_id, merchant_id, refund_amount, currency, refund_status, refund_reason,
       refund_timestamp, processed_at,
       CAST(epoch_us(processed_at) // 1000000 - epoch_us(refund_timestamp) // 1000000 AS BIGINT) AS refund_processing_time_seconds,
       CAST(refund_timestamp AS DATE) AS refund_date, CAST(strftime(CAST(refund_timestamp AS DATE), '%Y%m%d') AS INTEGER) AS date_key
FROM refunds
