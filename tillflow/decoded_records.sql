-- The records of one table with their payload fields. All times are UTC, without a zone.
WITH texts AS (
    SELECT * REPLACE (make_timestamp(epoch_us(broker_time)) AS broker_time),
           try(decode(record_key)) AS key_text,
           try(decode(record_value)) AS value_text
    FROM $records
),
objects AS (
    SELECT *,
           CASE WHEN try(json_type(value_text)) = 'OBJECT' THEN value_text END AS payload,
           try(json_type(key_text)) AS key_type
    FROM texts
),
members AS (
    SELECT *,
           payload IS NOT NULL AS readable,
           payload ->> 'event_id' AS event_id,
           payload ->> 'event_type' AS event_type,
           payload ->> 'customer_id' AS customer_id,
           payload ->> 'product_id' AS product_id,
           payload ->> 'session_id' AS session_id,
           payload ->> 'device' AS device,
           payload ->> 'page' AS page,
           payload ->> 'order_id' AS order_id,
           payload ->> 'currency' AS currency,
           payload ->> 'store_id' AS store_id,
           payload ->> 'payment_id' AS payment_id,
           payload ->> 'payment_method' AS payment_method,
           payload ->> 'status' AS status,
           payload ->> 'shipment_id' AS shipment_id,
           payload ->> 'carrier' AS carrier,
           payload ->> 'warehouse_id' AS warehouse_id,
           payload ->> 'shipping_method' AS shipping_method,
           payload ->> 'event_time' AS time_text,
           payload ->> 'amount' AS amount_text,
           payload ->> 'quantity' AS quantity_text
    FROM objects
)
SELECT *,
       CASE
           WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?)?')
               THEN try_cast(time_text AS TIMESTAMP)
           WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)')
               THEN make_timestamp(epoch_us(try_cast(time_text AS TIMESTAMPTZ)))
       END AS event_time,
       abs(epoch_us(event_time) - epoch_us(broker_time)) <= 3600000000 AS is_timely,
       CASE WHEN regexp_full_match(amount_text, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
            THEN try_cast(amount_text AS DECIMAL(12, 2)) END AS amount,
       CASE WHEN regexp_full_match(quantity_text, '-?(0|[1-9]\d*)') THEN try_cast(quantity_text AS INT) END AS quantity,
       CASE key_type
           WHEN 'OBJECT' THEN try(key_text ->> 'customer_id')
           WHEN 'VARCHAR' THEN try(key_text ->> '$')
           ELSE key_text
       END AS key_customer
FROM members
