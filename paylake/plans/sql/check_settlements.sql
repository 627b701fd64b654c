-- check_settlements: the expected result, stated in DuckDB SQL over the raw ledger tables.
SELECT 'settlements' AS table_name, 'period_not_calendar_month' AS rule, settlement_id AS key_value FROM settlements
WHERE settlement_period_start <> date_trunc('month', settlement_period_start) OR settlement_period_end <> last_day(settlement_period_start)
UNION ALL
SELECT 'settlements', 'fee_mismatch', settlement_id FROM settlements WHERE platform_fee <> round(gross_payment_amount * 0.02, 2)
UNION ALL
SELECT 'settlements', 'tax_mismatch', settlement_id FROM settlements WHERE tax_amount <> round(platform_fee * 0.18, 2)
UNION ALL
SELECT 'settlements', 'net_mismatch', settlement_id FROM settlements
WHERE net_settlement_amount <> gross_payment_amount - refund_deductions - chargeback_deductions - platform_fee - tax_amount
