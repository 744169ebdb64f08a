-- Distinct payments per day, method and currency.
WITH days AS (
    SELECT event_time::DATE AS payment_date, payment_method, currency, count(*) AS attempts,
           count(*) FILTER (status = 'SUCCESS') AS successes,
           coalesce(sum(amount) FILTER (status = 'SUCCESS'), 0)::DECIMAL(22, 2) AS collected
    FROM (SELECT DISTINCT ON (record_value) * FROM raw_events WHERE event_type = 'PAYMENT_COMPLETED')
    WHERE event_time IS NOT NULL
    GROUP BY ALL
)
SELECT *, successes / attempts AS success_rate,
       (SELECT sum(w.successes) / sum(w.attempts) FROM days w
        WHERE w.payment_method IS NOT DISTINCT FROM d.payment_method AND w.currency IS NOT DISTINCT FROM d.currency
          AND d.payment_date - w.payment_date BETWEEN 0 AND 6) AS success_rate_7d
FROM days d
