-- settlement_payout_calendar: the expected result, stated in DuckDB SQL over the raw ledger tables.
WITH paid AS (
    SELECT merchant_id, settlement_date, settlement_date - settlement_period_end AS delay
    FROM settlements WHERE settlement_status = 'SETTLED' AND settlement_date IS NOT NULL
),
usual AS (
    SELECT merchant_id, CAST(ceil(CAST(sum(delay) AS DOUBLE) / count(*)) AS INTEGER) AS days
    FROM paid GROUP BY merchant_id
),
overall AS (
    SELECT CAST(ceil(CAST(sum(delay) AS DOUBLE) / count(*)) AS INTEGER) AS days, max(settlement_date) AS as_of
    FROM paid
),
dated AS (
    SELECT s.settlement_id, s.merchant_id, s.settlement_period_start, s.settlement_period_end,
           coalesce(u.days, o.days) AS expected_delay_days,
           s.settlement_period_end + coalesce(u.days, o.days) AS expected_payout_date,
           CASE WHEN s.settlement_status = 'SETTLED' THEN s.settlement_date END AS payout_date, o.as_of
    FROM settlements s
    CROSS JOIN overall o
    LEFT JOIN usual u ON s.merchant_id = u.merchant_id
)
SELECT settlement_id, merchant_id, settlement_period_start, settlement_period_end, expected_delay_days,
       expected_payout_date, payout_date,
       greatest(coalesce(payout_date, as_of) - expected_payout_date, 0) AS days_late,
       coalesce(payout_date, as_of) > expected_payout_date AS is_late
FROM dated
