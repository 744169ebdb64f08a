-- The members of each event type by JSON type. A member is looked up by JSON pointer, so any name works.
WITH members AS (
    SELECT *, unnest(list_distinct(json_keys(payload))) AS member_name
    FROM (SELECT event_type, broker_time, payload, count(*) OVER (PARTITION BY event_type) AS total
          FROM raw_events WHERE readable)
)
SELECT event_type, member_name,
       CASE json_type(payload, '/' || replace(replace(member_name, '~', '~0'), '/', '~1'))
           WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
           WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number'
       END AS json_type,
       count(*) AS records, count(*) / min(total) AS record_share,
       min(broker_time) AS first_seen, max(broker_time) AS last_seen
FROM members
GROUP BY ALL
