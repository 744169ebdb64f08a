"""Registry of jobs that can be run by name. Each takes a SparkSession and a data directory and returns its result."""

from tillflow.models.anomalies import traffic_anomaly_model
from tillflow.models.forecast import traffic_forecast
from tillflow.models.propensity import conversion_propensity_model
from tillflow.models.recommendations import product_recommendations
from tillflow.models.segments import customer_segments
from tillflow.models.shipping_time import shipping_time_model
from tillflow.plans.archive import archive_compaction
from tillflow.plans.attribution import (
    conversion_last_touch,
    conversion_topic_audit,
    conversion_window_sweep,
    conversions_backfill,
    hot_join_keys_approx,
    product_funnel,
)
from tillflow.plans.audience import (
    linked_customer_groups,
    product_browse_rank,
    unique_viewers_approx,
)
from tillflow.plans.consumer_groups import (
    commit_latency_report,
    consumer_group_lag,
    resume_from_commits,
)
from tillflow.plans.curation import (
    daily_summary_incremental,
    decode_events,
    payload_schema_profile,
    typed_event_tables,
)
from tillflow.plans.dead_letters import dlq_readback, dlq_source_recovery
from tillflow.plans.fulfilment import (
    order_sequence_anomalies,
    shipping_time_report,
    unshipped_backlog_hourly,
)
from tillflow.plans.lateness import (
    ingest_delay_quantiles_approx,
    late_records,
    lateness_allowance_sweep,
)
from tillflow.plans.outbox import publish_outbox_events
from tillflow.plans.progress_reports import (
    latest_progress_snapshot,
    progress_run_summary,
)
from tillflow.plans.resends import event_id_conflicts, resend_horizon_sweep
from tillflow.plans.sales import (
    orders_price_as_of,
    payment_method_daily,
    payment_reconciliation,
    revenue_rollup,
)
from tillflow.plans.topics import (
    conversions_readback,
    customer_trace,
    event_log_lines,
    key_encoding_audit,
    offset_gaps,
    partition_hot_keys,
    partition_offset_report,
)
from tillflow.streaming.app import event_streaming_app, live_progress_log
from tillflow.streaming.catalog import product_catalog_merge
from tillflow.streaming.consumers import (
    consumer_group_fanout_stream,
    orders_readback_stream,
    rate_limited_catchup_stream,
    views_tail_stream,
)
from tillflow.streaming.conversions import (
    abandoned_views_stream,
    conversion_rate_hourly_stream,
    conversions_late_repair,
    conversions_stream,
)
from tillflow.streaming.dashboards import (
    customer_profile_stream,
    dashboard_database_load,
    order_status_upsert_stream,
    store_revenue_hourly_stream,
    trending_products_stream,
)
from tillflow.streaming.dead_letters import poison_dlq_stream
from tillflow.streaming.inspector import topic_inspector_stream
from tillflow.streaming.intake import (
    bad_record_alerts_stream,
    dedup_events_stream,
    event_archive_stream,
    validate_quarantine_stream,
)
from tillflow.streaming.order_flow import (
    enrich_orders_stream,
    order_fulfilment_stream,
    order_payment_stream,
    payment_shipment_stream,
    unpaid_orders_stream,
)
from tillflow.streaming.quarantine import quarantine_repair
from tillflow.streaming.relay import outbox_to_consumers_stream
from tillflow.streaming.routing import (
    rekey_events_stream,
    route_all_stream,
    route_counts_stream,
    route_orders_stream,
    route_payments_stream,
    route_shipments_stream,
    route_views_stream,
)
from tillflow.streaming.state_monitor import conversion_state_monitor
from tillflow.streaming.visits import browse_sessions_stream

STREAMING_JOBS = (
    event_streaming_app,
    live_progress_log,
    product_catalog_merge,
    orders_readback_stream,
    consumer_group_fanout_stream,
    views_tail_stream,
    rate_limited_catchup_stream,
    conversions_stream,
    conversions_late_repair,
    abandoned_views_stream,
    conversion_rate_hourly_stream,
    order_status_upsert_stream,
    customer_profile_stream,
    store_revenue_hourly_stream,
    trending_products_stream,
    dashboard_database_load,
    poison_dlq_stream,
    event_archive_stream,
    validate_quarantine_stream,
    dedup_events_stream,
    bad_record_alerts_stream,
    enrich_orders_stream,
    order_payment_stream,
    payment_shipment_stream,
    order_fulfilment_stream,
    unpaid_orders_stream,
    route_orders_stream,
    route_payments_stream,
    route_shipments_stream,
    route_views_stream,
    route_all_stream,
    route_counts_stream,
    rekey_events_stream,
    conversion_state_monitor,
    browse_sessions_stream,
    topic_inspector_stream,
    outbox_to_consumers_stream,
    quarantine_repair,
)

BATCH_JOBS = (
    conversions_backfill,
    conversion_last_touch,
    conversion_window_sweep,
    conversion_topic_audit,
    product_funnel,
    hot_join_keys_approx,
    unique_viewers_approx,
    linked_customer_groups,
    product_browse_rank,
    resume_from_commits,
    consumer_group_lag,
    commit_latency_report,
    decode_events,
    typed_event_tables,
    daily_summary_incremental,
    payload_schema_profile,
    dlq_readback,
    dlq_source_recovery,
    order_sequence_anomalies,
    unshipped_backlog_hourly,
    shipping_time_report,
    late_records,
    lateness_allowance_sweep,
    ingest_delay_quantiles_approx,
    resend_horizon_sweep,
    event_id_conflicts,
    publish_outbox_events,
    latest_progress_snapshot,
    progress_run_summary,
    revenue_rollup,
    orders_price_as_of,
    payment_method_daily,
    payment_reconciliation,
    partition_offset_report,
    offset_gaps,
    partition_hot_keys,
    key_encoding_audit,
    customer_trace,
    event_log_lines,
    conversions_readback,
    archive_compaction,
)

MODEL_JOBS = (
    traffic_anomaly_model,
    traffic_forecast,
    conversion_propensity_model,
    product_recommendations,
    customer_segments,
    shipping_time_model,
)

JOBS = {job.__name__: job for job in (*STREAMING_JOBS, *BATCH_JOBS, *MODEL_JOBS)}
