-- Key forms, contradictions and split keys per topic.
WITH keyed AS (
    SELECT *, count(DISTINCT partition_no) OVER (PARTITION BY topic, record_key) AS partitions
    FROM (FROM raw_events UNION ALL BY NAME FROM downstream_events)
)
SELECT topic,
       CASE WHEN record_key IS NULL THEN 'MISSING' WHEN key_type = 'OBJECT' THEN 'OBJECT'
            WHEN key_type = 'VARCHAR' THEN 'QUOTED' ELSE 'BARE' END AS key_form,
       count(*) AS records, count(*) FILTER (key_customer <> customer_id) AS mismatches,
       count(DISTINCT record_key) AS distinct_keys, count(DISTINCT record_key) FILTER (partitions > 1) AS split_keys
FROM keyed
GROUP BY ALL
