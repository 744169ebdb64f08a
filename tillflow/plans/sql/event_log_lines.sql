-- One numbered line per readable record.
SELECT row_number() OVER (ORDER BY broker_time, partition_no, record_offset) AS line_no, partition_no, record_offset,
       concat(printf('%06d', line_no), ' | ', event_type, repeat(' ', 20 - coalesce(length(event_type), 0)), ' | ',
              customer_id, ' | ', product_id, ' | ', time_text) AS line
FROM raw_events
WHERE readable
