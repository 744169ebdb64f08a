-- The last report of each of the six queries in each run.
WITH expected AS (
    SELECT DISTINCT run_id, unnest(['orders', 'payments', 'shipments', 'views', 'conversions', 'poisons']) AS query_name
    FROM progress_reports
)
SELECT run_id, query_name, batch_id IS NOT NULL AS has_batch, batch_id, make_timestamp(epoch_us(batch_time)) AS batch_time,
       num_input_rows, input_rows_per_second, processed_rows_per_second, duration_ms.trigger_execution AS trigger_ms
FROM expected LEFT JOIN progress_reports USING (run_id, query_name)
QUALIFY row_number() OVER (PARTITION BY run_id, query_name ORDER BY batch_time DESC, batch_id DESC) = 1
