-- Throughput and streaks per run and query.
WITH batches AS (
    SELECT *, coalesce(NOT isnan(input_rows_per_second) AND NOT isnan(processed_rows_per_second)
                       AND input_rows_per_second > processed_rows_per_second, false) AS behind
    FROM progress_reports
    WHERE num_input_rows > 0
    QUALIFY row_number() OVER (PARTITION BY run_id, query_name, batch_id ORDER BY batch_time DESC) = 1
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, query_name ORDER BY batch_id)
              - row_number() OVER (PARTITION BY run_id, query_name, behind ORDER BY batch_id) AS island
    FROM batches
)
SELECT run_id, query_name, count(*) AS batches, sum(num_input_rows)::BIGINT AS input_rows,
       max(batch_id) - min(batch_id) + 1 - count(*) AS unseen_batches,
       avg(duration_ms.trigger_execution) AS mean_trigger_ms, max(duration_ms.trigger_execution) AS max_trigger_ms,
       count(*) FILTER (behind) AS behind_batches, coalesce(max(streak) FILTER (behind), 0) AS longest_behind_streak
FROM (SELECT *, count(*) OVER (PARTITION BY run_id, query_name, behind, island) AS streak FROM islands)
GROUP BY ALL
