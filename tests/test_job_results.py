"""Compare each job with its reference SQL: row for row if the result is deterministic, within tolerance otherwise."""

import json
import math
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from operator import itemgetter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.records import collect_rows
from tests.trials import Outcome, parametrize_jobs, to_multiset
from tillflow.plans.archive import archive_compaction
from tillflow.plans.audience import product_browse_rank, unique_viewers_approx
from tillflow.plans.curation import decode_events
from tillflow.plans.dead_letters import dlq_readback
from tillflow.plans.lateness import ingest_delay_quantiles_approx
from tillflow.plans.outbox import publish_outbox_events
from tillflow.schemas import OUTPUTS, POSITION_COLUMNS, RECORD_SCHEMA
from tillflow.streaming.app import event_streaming_app, live_progress_log
from tillflow.streaming.consumers import rate_limited_catchup_stream
from tillflow.streaming.conversions import conversions_late_repair, conversions_stream
from tillflow.streaming.dead_letters import poison_dlq_stream
from tillflow.streaming.inspector import topic_inspector_stream
from tillflow.streaming.intake import validate_quarantine_stream
from tillflow.streaming.relay import outbox_to_consumers_stream
from tillflow.streaming.routing import rekey_events_stream
from tillflow.streaming.state_monitor import conversion_state_monitor

# These jobs are approximate, or have columns that cannot be expressed in SQL. Each has a dedicated test below.
OPEN_JOBS = (
    archive_compaction,
    conversion_state_monitor,
    conversions_late_repair,
    conversions_stream,
    decode_events,
    dlq_readback,
    event_streaming_app,
    ingest_delay_quantiles_approx,
    live_progress_log,
    outbox_to_consumers_stream,
    poison_dlq_stream,
    product_browse_rank,
    publish_outbox_events,
    rate_limited_catchup_stream,
    rekey_events_stream,
    topic_inspector_stream,
    unique_viewers_approx,
)


def read_table_rows(outcome: Outcome, table: str) -> list[dict]:
    return collect_rows(pq.read_table(outcome.data_dir / f"{table}.parquet"))


def assert_on_time_pairs_published(
    outcome: Outcome, published: Counter, columns: list[str]
) -> None:
    pairs = outcome.stated(conversions_stream)
    assert (
        not to_multiset(
            (pair for pair in pairs if not pair["has_late_record"]), columns
        )
        - published
    )
    assert not published - to_multiset(pairs, columns)


def format_iso_millis(timestamp: datetime | None) -> str | None:
    return timestamp and timestamp.isoformat(timespec="milliseconds").replace(
        "+00:00", "Z"
    )


@parametrize_jobs(conversions_stream)
def test_streamed_conversions_omit_only_pairs_with_late_records(outcome):
    assert outcome.columns == ["record_key", "record_value"]
    assert_on_time_pairs_published(
        outcome, to_multiset(outcome.rows, outcome.columns), outcome.columns
    )


@parametrize_jobs(event_streaming_app)
def test_app_writes_all_six_outputs_across_restarts(outcome):
    non_conversion_rows = (row for row in outcome.rows if row["topic"] != "conversions")
    assert to_multiset(non_conversion_rows, outcome.columns) == to_multiset(
        outcome.stated(), outcome.columns
    )
    conversions = {
        (row["record_key"],): row["records"]
        for row in outcome.rows
        if row["topic"] == "conversions"
    }
    assert_on_time_pairs_published(outcome, Counter(conversions), ["record_key"])


@parametrize_jobs(conversions_late_repair)
def test_late_repair_adds_pairs_missed_by_stream(outcome):
    outcome.assert_as_stated()
    assert all(
        row["streamed_pairs"] + row["repaired_pairs"] == row["pairs"]
        for row in outcome.rows
    )
    late_pair_count = sum(
        pair["has_late_record"] for pair in outcome.stated(conversions_stream)
    )
    assert sum(row["repaired_pairs"] for row in outcome.rows) <= late_pair_count


@parametrize_jobs(decode_events)
def test_decoded_events_share_one_processing_time(outcome):
    outcome.assert_as_stated()
    processing_times = {row["processing_time"] for row in outcome.rows}
    assert len(processing_times) <= 1
    assert all(
        timedelta(0) <= datetime.now(UTC) - timestamp < timedelta(hours=1)
        for timestamp in processing_times
    )


@parametrize_jobs(poison_dlq_stream)
def test_dead_letters_are_compact_json_without_null_fields(outcome):
    outcome.assert_as_stated()
    for row in outcome.rows:
        dead_letter = {
            "event_type": row["event_type"],
            "event_time": format_iso_millis(row["event_time"]),
            "customer_id": row["customer_id"],
            "processing_time": format_iso_millis(row["processing_time"]),
            "topic": "events-dlq",
            "partition": row["source_partition"],
            "offset": row["source_offset"],
        }
        non_null_fields = {
            name: value for name, value in dead_letter.items() if value is not None
        }
        assert "processing_time" in non_null_fields
        assert row["record_value"] == json.dumps(
            non_null_fields, separators=(",", ":"), ensure_ascii=False
        )


@parametrize_jobs(dlq_readback)
def test_dlq_readback_preserves_json_fields_and_order(outcome):
    outcome.assert_as_stated()
    dead_letters = (
        record
        for record in read_table_rows(outcome, "downstream_records")
        if record["topic"] == "events-dlq"
    )
    payloads = {
        f"{record['partition_no']}_{record['record_offset']}": record["record_value"]
        for record in dead_letters
    }
    for row in outcome.rows:
        assert (row["pretty"] is not None) == row["readable"]
        if row["readable"]:
            fields = json.loads(
                payloads[row["label"]], object_pairs_hook=list, parse_float=str
            )
            assert (
                json.loads(row["pretty"], object_pairs_hook=list, parse_float=str)
                == fields
            )
            assert row["pretty"].isascii() and row["pretty"].count('\n  "') == len(
                fields
            )


@parametrize_jobs(topic_inspector_stream)
def test_topic_inspector_renders_full_payloads(outcome):
    outcome.assert_as_stated()
    decoder = json.JSONDecoder(object_pairs_hook=list, parse_float=str)
    source_records = {
        (record["topic"], *map(record.get, POSITION_COLUMNS)): record
        for record in read_table_rows(outcome, "downstream_records")
    }
    for row in outcome.rows:
        value = source_records[row["topic"], *map(row.get, POSITION_COLUMNS)][
            "record_value"
        ]
        text = None if value is None else value.decode(errors="replace")
        if row["readable"]:
            assert (
                row["body"].isascii()
                and decoder.decode(row["body"]) == decoder.raw_decode(text.lstrip())[0]
            )
        else:
            assert row["body"] == (
                text if value is None or text.encode() == value else value.hex().upper()
            )


@parametrize_jobs(validate_quarantine_stream, shops=["awkward"])
def test_non_quarantined_records_are_accepted_unchanged(outcome):
    quarantined = to_multiset(outcome.rows, POSITION_COLUMNS)
    expected = (
        row
        for row in read_table_rows(outcome, "event_records")
        if not quarantined[*map(row.get, POSITION_COLUMNS)]
    )
    accepted = collect_rows(
        pq.read_table(outcome.work_dir / "validated/verdict=accepted")
    )
    assert accepted and to_multiset(accepted, RECORD_SCHEMA.names) == to_multiset(
        expected, RECORD_SCHEMA.names
    )


@parametrize_jobs(archive_compaction)
def test_compaction_writes_one_file_per_small_closed_date_partition(outcome):
    outcome.assert_as_stated()
    for row in outcome.rows:
        assert (
            row["files_after"] == (1 if row["compacted"] else row["files_before"])
            and row["stored_bytes"] > 0
        )


@parametrize_jobs(outbox_to_consumers_stream)
def test_both_consumer_groups_receive_events_in_outbox_order(outcome):
    columns = ["group_id", "topic", "event_id", "event_time", "order_id", "customer_id"]
    assert to_multiset(outcome.rows, columns) == to_multiset(outcome.stated(), columns)
    for shared_columns in (["topic", *POSITION_COLUMNS], outcome.columns[1:]):
        assert set(to_multiset(outcome.rows, shared_columns).values()) <= {2}

    def sort_by_customer(rows: list[dict], order_column: str) -> list[tuple]:
        customer_rows = (row for row in rows if row["customer_id"] is not None)
        return [
            (*map(row.get, columns),)
            for row in sorted(
                customer_rows, key=itemgetter("group_id", "customer_id", order_column)
            )
        ]

    assert sort_by_customer(outcome.rows, "record_offset") == sort_by_customer(
        outcome.stated(), "outbox_no"
    )
    keyed_rows = [row for row in outcome.rows if row["record_key"]]
    assert len(to_multiset(keyed_rows, ["record_key", "partition_no"])) == len(
        to_multiset(keyed_rows, ["record_key"])
    )


@parametrize_jobs(publish_outbox_events)
def test_published_records_round_trip_to_outbox_rows(outcome):
    outbox_rows = {
        row.pop("outbox_no"): row for row in read_table_rows(outcome, "outbox_events")
    }
    assert sorted(record["outbox_no"] for record in outcome.rows) == sorted(outbox_rows)
    partitions_by_key = defaultdict(set)
    for record in outcome.rows:
        row = outbox_rows[record["outbox_no"]]
        row["event_time"] = row["event_time"].isoformat()
        row["amount"] = row["amount"] if math.isfinite(row["amount"] or 0) else None
        assert json.loads(record["record_value"]) == {
            name: value for name, value in row.items() if value is not None
        }
        assert all(
            json.dumps(text) in record["record_value"]
            for text in row.values()
            if isinstance(text, str)
        )
        assert record["record_key"] == (
            None if row["customer_id"] is None else json.dumps(row["customer_id"])
        )
        assert record["topic"] == "events" and record["partition_no"] in (0, 1, 2)
        partitions_by_key[record["record_key"]].add(record["partition_no"])
    assert all(
        len(partitions) == 1
        for key, partitions in partitions_by_key.items()
        if key is not None
    )


@parametrize_jobs(rekey_events_stream)
def test_rekeying_assigns_each_customer_to_one_partition(outcome):
    columns = ["source_partition", "source_offset", "record_key", "value_bytes"]
    expected = outcome.stated()
    for row in expected:
        row["record_key"] = (
            None if row["key_customer"] is None else json.dumps(row["key_customer"])
        )
    assert to_multiset(outcome.rows, columns) == to_multiset(expected, columns)
    keyed_rows = [row for row in outcome.rows if row["record_key"]]
    assert len(to_multiset(keyed_rows, ["record_key", "partition_no"])) == len(
        to_multiset(keyed_rows, ["record_key"])
    )


@parametrize_jobs(rate_limited_catchup_stream)
def test_catchup_respects_rate_limit_and_per_partition_order(outcome):
    outcome.assert_as_stated()
    batch_sizes = Counter(row["batch_no"] for row in outcome.rows)
    assert (
        sorted(batch_sizes) == list(range(len(batch_sizes))) and len(batch_sizes) <= 16
    )
    assert max(batch_sizes.values(), default=0) <= max(
        5, math.ceil(len(outcome.rows) / 8)
    )
    by_offset = sorted(
        outcome.rows, key=lambda row: (row["partition_no"], row["record_offset"])
    )
    assert by_offset == sorted(
        by_offset, key=lambda row: (row["partition_no"], row["batch_no"])
    )


@parametrize_jobs(live_progress_log)
def test_progress_log_counts_each_record_and_batch_once(outcome):
    assert sorted(row["query_name"] for row in outcome.rows) == sorted(OUTPUTS)
    record_count = len(read_table_rows(outcome, "event_records"))
    for row in outcome.rows:
        assert row["input_records"] == record_count
        if record_count:
            assert row["batches"] == row["last_batch_id"] + 1 >= 2
            assert row["total_duration_ms"] > 0 and row["processed_rows_per_second"] > 0
        else:
            assert (row["batches"], row["last_batch_id"]) == (0, None)


@parametrize_jobs(conversion_state_monitor)
def test_join_state_counts_reconcile_and_stay_below_input_size(outcome):
    batches = sorted(outcome.rows, key=lambda row: row["batch_id"])
    state_size = 0
    for batch_id, batch in enumerate(batches):
        state_size += batch["added_entries"] - batch["released_entries"]
        assert (batch["batch_id"], batch["held_entries"]) == (batch_id, state_size)
        assert (
            batch["held_orders"]
            <= state_size - batch["held_views"]
            <= 2 * batch["held_orders"]
        )
    assert_on_time_pairs_published(
        outcome, Counter({(): sum(batch["conversions"] for batch in batches)}), []
    )
    if outcome.shop != "empty":
        assert 0 < state_size < sum(batch["added_entries"] for batch in batches) / 2
    if outcome.shop == "sample":
        assert sum(batch["late_entries"] for batch in batches) > 0


@parametrize_jobs(ingest_delay_quantiles_approx)
def test_delay_quantiles_are_observed_values_within_rank_tolerance(outcome):
    delays_by_group = {
        (row["arrival_date"], row["event_type"]): row["delays"]
        for row in outcome.stated()
    }
    assert to_multiset(outcome.rows, ["arrival_date", "event_type"]) == Counter(
        delays_by_group.keys()
    )
    for row in outcome.rows:
        delays = delays_by_group[row["arrival_date"], row["event_type"]]
        count = len(delays)
        assert (row["records"], row["min_delay"], row["max_delay"]) == (
            count,
            delays[0],
            delays[-1],
        )
        for column, quantile in {
            "p50_delay": 0.5,
            "p95_delay": 0.95,
            "p99_delay": 0.99,
        }.items():
            ranks = (
                rank for rank, delay in enumerate(delays, 1) if delay == row[column]
            )
            assert any(
                abs(rank - quantile * count) <= 0.005 * count + 1 for rank in ranks
            )


@parametrize_jobs(unique_viewers_approx)
def test_viewer_estimates_are_within_five_percent(outcome):
    exact_columns = ["view_date", "category", "view_records"]
    expected = {(row["view_date"], row["category"]): row for row in outcome.stated()}
    assert to_multiset(outcome.rows, exact_columns) == to_multiset(
        expected.values(), exact_columns
    )
    for row in outcome.rows:
        for column in ("daily_viewers", "weekly_viewers"):
            assert row[column] == pytest.approx(
                expected[row["view_date"], row["category"]][column], rel=0.05
            )


@parametrize_jobs(product_browse_rank)
def test_browse_rank_matches_exact_pagerank(outcome):
    adjacency = {row["product_id"]: row["targets"] for row in outcome.stated()}
    in_degrees = Counter(target for targets in adjacency.values() for target in targets)
    expected = Counter(
        (product, in_degrees[product], len(targets))
        for product, targets in adjacency.items()
    )
    assert (
        to_multiset(outcome.rows, ["product_id", "moves_in", "moves_out"]) == expected
    )

    product_index = {product: index for index, product in enumerate(adjacency)}
    num_products = len(adjacency)
    transition_matrix = np.zeros((num_products, num_products))
    for product, targets in adjacency.items():
        for target in targets or adjacency:
            transition_matrix[product_index[target], product_index[product]] += 1 / len(
                targets or adjacency
            )
    exact_scores = np.linalg.solve(
        np.eye(num_products) - 0.85 * transition_matrix,
        np.full(num_products, 0.15) / num_products,
    )
    for row in outcome.rows:
        assert row["score"] == pytest.approx(
            exact_scores[product_index[row["product_id"]]], rel=0.001
        )
