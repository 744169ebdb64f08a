-- The five keys with the most records in each partition of the raw topic.
WITH per_key AS (
    SELECT partition_no, record_key AS key_bytes, key_text, count(*) AS records,
           coalesce(sum(octet_length(record_value)), 0)::BIGINT AS value_bytes
    FROM raw_events
    GROUP BY ALL
)
SELECT partition_no,
       (row_number() OVER (PARTITION BY partition_no ORDER BY records DESC, key_bytes NULLS FIRST))::INT AS key_rank,
       key_text AS record_key, records, value_bytes,
       (sum(records) OVER (PARTITION BY partition_no))::BIGINT AS partition_records,
       records / partition_records AS record_share
FROM per_key
QUALIFY key_rank <= 5
