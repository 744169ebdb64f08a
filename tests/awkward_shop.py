"""A small shop dataset dominated by edge cases: ties, boundary values, redeliveries, nulls and malformed payloads.

All rows, including the malformed payloads, are synthetic test data generated from a fixed seed.
"""

import json
from collections import Counter
from collections.abc import Iterator
from datetime import UTC, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tests.records import to_arrow_table
from tillflow.schemas import (
    INT,
    ORDER,
    OUTPUTS,
    PAYMENT,
    POISON,
    ROUTES,
    SHIPMENT,
    TABLE_SCHEMAS,
    TEXT,
    VIEW,
    build_schema,
)

MICROSECOND = 0.000001
HOUR, DAY = 3600, 86400

# Skewed key: the first customer gets a third of the rows.
CUSTOMERS = [
    *["CUST-0001"] * 7,
    "CUST-0012",
    " cust-0012\t",
    "",
    None,
    100,
    'Zoë "Z" \\',
    "😀",
    "￮",
]
CUSTOMERS += [f"CUST-{number:04}" for number in range(2, 8)]
PRODUCTS = [
    *["PROD-0001"] * 4,
    "prod-0001",
    "",
    None,
    7,
    *(f"PROD-{number:04}" for number in range(2, 12)),
]
AMOUNTS = [*[10.5] * 6, 5.25, "10.50", 0.005, -3, 1e30, "ten", None]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"\xff\xfe\x80",
    b"null",
    b"[1]",
    b"gave up",
    b'{"event_type": "ORDER_CREATED", "custo',
]

OUTBOX_SCHEMA = build_schema(
    **{field.name: field.dataType for field in TABLE_SCHEMAS["outbox_events"]},
    order_id=TEXT,
    page=TEXT,
    quantity=INT,
)


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> None:
    """Write all input tables to ``folder`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in {**TABLE_SCHEMAS, "outbox_events": OUTBOX_SCHEMA}.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate the rows of every input table, in random order."""
    rng = Random(seed)
    raw = _generate_raw_records(rng)
    downstream = _generate_downstream_records(rng)
    tables = {
        "event_records": raw,
        "downstream_records": downstream,
        "group_commits": _generate_offset_commits(rng, raw + downstream),
        "progress_reports": _generate_progress_reports(rng),
        "outbox_events": _generate_outbox_events(rng),
        "product_changes": _generate_product_changes(rng),
        "products": [
            {"product_id": f"PROD-{number:04}", **_generate_event_details(rng)}
            for number in range(1, 9)
        ],
        "shoppers": [
            {"customer_id": f"CUST-{n:04}", "tier": rng.choice(["BASIC", "PLUS", None])}
            for n in range(6)
        ],
        "stores": [
            {"store_id": "S1", "store_name": "One", "store_region": "NORTH"},
            {"store_id": "S2"},
        ],
        "warehouses": [
            {"warehouse_id": "W1", "warehouse_region": "EAST"},
            {"warehouse_id": "W2"},
        ],
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def _add_random_delay(rng: Random, time: datetime, *seconds: float) -> datetime:
    return time + timedelta(seconds=rng.choice(seconds))


def _random_boundary_time(
    rng: Random, first_day: datetime = datetime(2026, 3, 5, tzinfo=UTC)
) -> datetime:
    """Pick one of a few timestamps near hour and day boundaries over ten days, so that customer journeys overlap."""
    hour = _add_random_delay(
        rng, first_day + timedelta(days=rng.randrange(10)), 0, 7 * HOUR
    )
    return _add_random_delay(
        rng, hour, -30, -MICROSECOND, 0, 0, 5, 900, 1800, 3600 + MICROSECOND
    )


def _generate_payload(
    rng: Random, event_type: str | None, time: datetime, **fields
) -> bytes:
    time_variants = [
        *[time.isoformat()] * 20,
        time.isoformat().replace("+00:00", "Z"),
        time.astimezone(timezone(timedelta(hours=5, minutes=30))).isoformat(),
        time.replace(tzinfo=None).isoformat(" "),
        time.date().isoformat(),
        rng.choice(["2026-02-30T10:00:00Z", "0001-01-01", "1969-12-31T23:59:59.5Z"]),
        None,
    ]
    event_id = rng.choice([*[f"E{rng.randrange(10**6)}"] * 12, "shared", "", None])
    header = {
        "event_id": event_id,
        "event_type": event_type,
        "event_time": rng.choice(time_variants),
    }
    fields = {
        name: value
        for name, value in (header | fields).items()
        if value is not None or rng.random() < 0.5
    }
    text = json.dumps(
        fields,
        ensure_ascii=rng.random() < 0.5,
        indent=rng.choice([None, None, None, 1]),
    )
    extra_fields = [
        '"event_type": "AGAIN"',
        '"meta": {"event_type": "ORDER_CREATED", "a": ["b", ":"]}',
        '"a/b": [true]',
    ]
    if event_type and rng.random() < 0.1:
        text = f"{text[:-1]}, {rng.choice(extra_fields)}}}".replace(
            "_CREATED", "_CREATE\\u0044"
        )
    return text.encode()


def _generate_purchase_events(
    rng: Random, time: datetime
) -> Iterator[tuple[str | None, datetime, dict]]:
    """Yield (type, time, fields) for each event of one purchase. Any step may be missing or duplicated."""
    pick = rng.choice
    ids = {"customer_id": pick(CUSTOMERS), "product_id": pick(PRODUCTS)}
    order = {
        **ids,
        "order_id": pick([*[f"O{rng.randrange(10**6)}"] * 12, "shared", "", None]),
    }
    session_id = pick(
        [*[f"{ids['customer_id']}-{time.day}"] * 60, "", None, f"shared-{time.day % 2}"]
    )

    def generate_amount_fields() -> dict:
        return {
            "amount": pick(AMOUNTS),
            "currency": pick([*["INR"] * 8, "inr", "INR ", None]),
        }

    for _ in range(pick([0, 1, 1, 2, 3])):
        view = {
            **ids,
            "session_id": session_id,
            "device": pick(["MOBILE", "TABLET", None]),
            "page": pick(["A", "B"]),
        }
        yield VIEW, _add_random_delay(rng, time, 0, 0, -5), view
    time = _add_random_delay(
        rng, time, -MICROSECOND, 0, 5, 20, 30, 30 + MICROSECOND, 60, 300
    )
    for _ in range(pick([0, 1, 1, 1, 2])):
        quantity = pick([1, 2, "3", -1, 2.5, 2**40, None])
        yield ORDER, time, {
            **order,
            **generate_amount_fields(),
            "quantity": quantity,
            "store_id": pick(["S1", "S2", "S9", None]),
        }
    time = _add_random_delay(rng, time, -MICROSECOND, 0, 10, 900, 900 + MICROSECOND)
    for number in range(pick([0, 1, 1, 1, 2])):
        status = pick([*["SUCCESS"] * 6, "FAILED", "success", None])
        payment = {
            "payment_id": f"PAY{number}",
            "status": status,
            "payment_method": pick(["UPI", "CARD", None]),
        }
        yield PAYMENT, time, {
            **order,
            **generate_amount_fields(),
            **payment,
            **pick([{}, {}, {}, {"customer_id": "other"}]),
        }
    for number in range(pick([0, 1, 1, 2])):
        shipment = {
            "carrier": pick(["A", None]),
            "warehouse_id": pick(["W1", "W2", "W9"]),
            "shipping_method": "EXPRESS",
        }
        shipped_at = _add_random_delay(
            rng,
            time,
            -MICROSECOND,
            0,
            1.5,
            HOUR,
            DAY - 1800,
            DAY,
            DAY + MICROSECOND,
            DAY + 1,
        )
        yield SHIPMENT, shipped_at, {
            **order,
            **shipment,
            "shipment_id": f"SHIP{number}",
        }
    for _ in range(pick([0, 0, 0, 1, 4])):
        yield pick(
            [POISON, POISON, POISON, "order_created", " PRODUCT_VIEWED", None]
        ), time, ids


def _generate_deliveries(
    rng: Random, topic: str, value: bytes, time: datetime, customer_id
) -> Iterator[dict]:
    """Yield the broker records for one payload: on time, early or late, and sometimes malformed or redelivered."""
    keys = [
        *[json.dumps(customer_id)] * 4,
        json.dumps({"customer_id": customer_id}),
        str(customer_id),
        '"someone"',
        None,
    ]
    key = rng.choice(keys)
    for _ in range(rng.choice([*[1] * 8, 2, 3])):
        yield {
            "topic": topic,
            "partition_no": rng.choice([0, 0, 1, 7]),
            "record_key": None if key is None else key.encode(),
            "record_value": (
                rng.choice(MALFORMED_PAYLOADS) if rng.random() < 0.04 else value
            ),
            "broker_time": _add_random_delay(
                rng,
                time,
                *[0] * 8,
                1,
                5,
                60,
                HOUR,
                HOUR + MICROSECOND,
                -HOUR,
                -HOUR - MICROSECOND,
                2 * DAY,
            ),
            "timestamp_type": 0,
        }


def _assign_offsets(rng: Random, records: list[dict]) -> list[dict]:
    """Assign offsets in arrival order, with gaps. Offsets in one partition exceed 32 bits."""
    last_offsets = Counter()
    for record in sorted(records, key=lambda r: r["broker_time"]):
        topic_partition = record["topic"], record["partition_no"]
        last_offsets[topic_partition] += rng.choice([*[1] * 20, 2, 100_000])
        record["record_offset"] = last_offsets[topic_partition] + (
            2**33 if record["partition_no"] == 7 else 10
        )
    return records


def _generate_raw_records(rng: Random) -> list[dict]:
    records = []
    for _ in range(300):
        for event_type, time, fields in _generate_purchase_events(
            rng, _random_boundary_time(rng)
        ):
            event_time = (
                _add_random_delay(rng, time, *[0] * 80, 400 * DAY, -400 * DAY)
                if event_type == VIEW
                else time
            )
            value = _generate_payload(rng, event_type, event_time, **fields)
            records += _generate_deliveries(
                rng, "events", value, time, fields["customer_id"]
            )
    return _assign_offsets(rng, records)


def _generate_downstream_records(rng: Random) -> list[dict]:
    topics = {event_type: [topic] for topic, event_type in ROUTES.items()} | {
        POISON: ["events-dlq"]
    }
    topics[ORDER].append("conversions")
    records = []
    for _ in range(120):
        for event_type, time, fields in _generate_purchase_events(
            rng, _random_boundary_time(rng, datetime(2026, 2, 22, tzinfo=UTC))
        ):
            if event_type == POISON:
                offset = rng.choice([3, 12, "13", 50_000, 2**33 + 1, 1.5, None])
                fields = {
                    **fields,
                    "partition": rng.choice([0, 7, 9, None]),
                    "offset": offset,
                }
            value = _generate_payload(rng, event_type, time, **fields)
            for topic in topics.get(event_type, ["Orders", "events"]):
                records += _generate_deliveries(
                    rng, topic, value, time, fields["customer_id"]
                )
    return _assign_offsets(rng, records)


def _generate_offset_commits(rng: Random, records: list[dict]) -> list[dict]:
    commits = [
        {
            "group_id": rng.choice(["CG-A", "CG-A", "CG-A", "cg-a"]),
            "topic": rng.choice([*[record["topic"]] * 20, "gone"]),
            "partition_no": rng.choice([*[record["partition_no"]] * 20, 9]),
            "next_offset": record["record_offset"] + rng.choice([0, 1, 1, 10**6]),
            "committed_at": _add_random_delay(
                rng,
                record["broker_time"].replace(hour=0, minute=0, second=0),
                0.0015,
                DAY,
            ),
        }
        for record in rng.sample(records, 80)
    ]
    return commits + commits[:10]


def _generate_progress_reports(rng: Random) -> list[dict]:
    rates = [1.0, 2.0, 2.0, 3.0, 3.0, float("inf"), float("nan"), None]
    reports = [
        {
            "run_id": run_id,
            "query_name": name,
            "batch_id": batch_id,
            "batch_time": datetime(2026, 3, 1, minute=minute, tzinfo=UTC),
            "num_input_rows": rng.choice([0, -1, 5, 5, 5, 9]),
            "input_rows_per_second": rng.choice(rates),
            "processed_rows_per_second": rng.choice([*[1.0] * 8, *rates]),
            "duration_ms": rng.choice(
                [None, {}, {"trigger_execution": 7}, {"trigger_execution": 40}]
            ),
        }
        for run_id in range(4)
        for name in rng.sample([*OUTPUTS, "Orders"], 3)
        for batch_id in rng.sample(range(2**16 - 15, 2**16 + 15), 20)
        for minute in rng.sample(range(3), rng.choice([1, 2]))
    ]
    return reports + reports[:40]


def _generate_outbox_events(rng: Random) -> list[dict]:
    texts = ["plain", "", None, 'a "b" \\u0041 \\', "\x00\n\t\x1f\x7f", "Zoë 😀", "[x]"]
    rows = [
        {
            "outbox_no": 3 * number,
            "event_id": f"E{number}",
            "event_type": ORDER,
            "event_time": _random_boundary_time(rng),
            "customer_id": rng.choice(texts),
            "order_id": f"O{number}",
            "page": rng.choice(texts),
            "quantity": rng.choice([1, -2, None]),
            "amount": rng.choice(
                [10.5, 1e300, -0.1, float("nan"), float("inf"), float("-inf"), None]
            ),
        }
        for number in range(60)
    ]
    return rows + rows[:15]


def _generate_event_details(rng: Random) -> dict:
    choices = {
        "title": ["Cup", " Ünit ", None],
        "category": ["A", "B", None],
        "list_price": [Decimal("9.99"), 0, None],
    }
    return {name: rng.choice(values) for name, values in choices.items()}


def _generate_product_changes(rng: Random) -> list[dict]:
    changes = []
    for number in range(60):
        is_delete = rng.random() < 0.3
        product_id = rng.choice(
            [*["PROD-0001"] * 3, "PROD-0002", "PROD-0003", "PROD-0009", "PROD-0010", ""]
        )
        change = {
            "change_no": 2 * number,
            "product_id": product_id,
            "changed_at": _random_boundary_time(rng),
        }
        changes.append(
            {
                **change,
                "is_delete": is_delete,
                **({} if is_delete else _generate_event_details(rng)),
            }
        )
    ties = [
        {**row, "change_no": row["change_no"] + 1, "is_delete": False, "title": "Tie"}
        for row in changes[:8]
    ]
    return changes + changes[:10] + ties
