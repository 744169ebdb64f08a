"""Compare skew-resistant operators with brute-force results on data with a hot key and frequent ties."""

from collections import Counter
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    lit,
    sort_array,
    spark_partition_id,
    timestamp_seconds,
    unix_seconds,
    when,
)

from tests.records import at, collect_rows, collect_sorted_values
from tillflow.operators import graphs, running
from tillflow.operators.as_of import join_as_of
from tillflow.operators.copies import (
    deduplicate_with_counts,
    deduplicate_within_arrow_batches,
)
from tillflow.operators.hot_keys import is_hot_key_candidate
from tillflow.operators.intervals import (
    HotCells,
    IntervalJoin,
    RangeMeasure,
    with_followed_flag,
    with_range_measures,
)
from tillflow.operators.lookup import lookup
from tillflow.operators.ranking import get_latest_per_group, get_top_n_per_group
from tillflow.storage import materialize

TIMED_SCHEMA = "id long, key string, event_time timestamp"


def generate_timed_rows(seed: int) -> list[tuple]:
    rng = Random(seed)
    timestamps = [
        None,
        *(
            at(seconds + jitter)
            for seconds in range(-240, 240, 10)
            for jitter in (0, 0, 0.000001)
        ),
    ]
    return [
        (row_id, rng.choice(["hot", "hot", "a", "b", None]), rng.choice(timestamps))
        for row_id in range(250)
    ]


def is_within_window(
    row: tuple, other: tuple, seconds_before: int, seconds_after: int
) -> bool:
    if None in (*row[1:], *other[1:]):
        return False
    return (
        row[1] == other[1]
        and -seconds_before <= (other[2] - row[2]).total_seconds() <= seconds_after
    )


def max_partition_size(df) -> int:
    return max(
        Counter(
            row["task"]
            for row in collect_rows(df.withColumn("task", spark_partition_id()))
        ).values()
    )


@pytest.fixture
def sixteen_tasks(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.mark.parametrize("seconds, crowd_size", [(0, 1000), (30, 1000), (30, 20)])
def test_interval_join_returns_each_pair_once(spark, seconds, crowd_size):
    left_rows = generate_timed_rows(1)
    right_rows = generate_timed_rows(2)
    left_df = spark.createDataFrame(left_rows, TIMED_SCHEMA)
    right_df = spark.createDataFrame(right_rows, TIMED_SCHEMA).toDF(
        "other_id", "key", "other_time"
    )
    join = IntervalJoin(
        left_df, right_df, ["key"], ("event_time", "other_time"), seconds
    )
    expected = [
        (left[0], right[0])
        for left in left_rows
        for right in right_rows
        if is_within_window(left, right, 0, seconds)
    ]
    assert (
        expected
        and collect_sorted_values(join.pairs(join.crowds(crowd_size)), "id", "other_id")
        == expected
    )


def test_interval_join_distributes_hot_key_across_partitions(spark, sixteen_tasks):
    df = spark.range(20_000).select(
        lit("hot").alias("key"), timestamp_seconds(col("id") * 60).alias("a")
    )
    assert (
        max_partition_size(
            IntervalJoin(df, df.toDF("key", "b"), ["key"], ("a", "b"), 30).pairs()
        )
        < 2_000
    )


@pytest.mark.parametrize("sizes", [(20_000, 1), (1, 20_000)])
def test_interval_join_distributes_same_timestamp_burst_across_partitions(
    spark, sixteen_tasks, sizes
):
    left_df, right_df = (
        spark.range(size).select("id", lit("hot"), lit(at(60))) for size in sizes
    )
    left_df = materialize(left_df.toDF("id", "key", "a"))
    right_df = materialize(right_df.toDF("other_id", "key", "b"))
    join = IntervalJoin(left_df, right_df, ["key"], ("a", "b"), 30)
    assert max_partition_size(join.pairs()) == 20_000
    assert max_partition_size(join.pairs(join.crowds(100))) < 3_000
    hot_cells = (
        HotCells(first_ids=("hot",)) if sizes[0] > 1 else HotCells(second_ids=("hot",))
    )
    assert (
        max_partition_size(join.pairs(hot_cells)) < 3_000
        and join.pairs(hot_cells).count() == 20_000
    )


def test_followed_flag_marks_events_with_follow_up_in_interval(spark):
    events = generate_timed_rows(3)
    follow_ups = generate_timed_rows(4)[:60]
    dfs = (spark.createDataFrame(rows, TIMED_SCHEMA) for rows in (events, follow_ups))
    expected = [
        (
            event[0],
            any(is_within_window(event, follow_up, 0, 30) for follow_up in follow_ups),
        )
        for event in events
    ]
    assert (
        collect_sorted_values(with_followed_flag(*dfs, ["key"], 30), "id", "followed")
        == expected
    )


def test_range_measures_count_duplicates_and_select_latest_value(spark):
    rows = [
        (row_id % 4, key, event_time)
        for row_id, key, event_time in generate_timed_rows(5) * 2
    ]
    is_odd = col("id") % 2 == 1
    measures = {
        "before": RangeMeasure(is_odd, before=30),
        "around": RangeMeasure(~is_odd, before=10, after=60),
        "latest": RangeMeasure(is_odd, before=30, latest=col("id")),
    }
    result_rows = collect_rows(
        with_range_measures(
            deduplicate_with_counts(spark.createDataFrame(rows, TIMED_SCHEMA)),
            ["key"],
            measures,
        )
    )
    assert sum(row["copies"] for row in result_rows) == len(rows)
    for row in result_rows:
        current = (row["id"], row["key"], row["event_time"])
        preceding = sorted(
            (other[2], other[0])
            for other in rows
            if other[0] % 2 and is_within_window(current, other, 30, 0)
        )
        assert (row["before"], row["latest"]) == (
            len(preceding),
            preceding[-1][1] if preceding else None,
        )
        assert row["around"] == sum(
            other[0] % 2 == 0 and is_within_window(current, other, 10, 60)
            for other in rows
        )


@pytest.mark.parametrize("keys", [[], ["key"]])
@pytest.mark.parametrize(
    "include_current, has_blocks",
    [(True, True), (False, True), (True, False), (False, False)],
)
def test_running_aggregates_match_native_window(
    spark, monkeypatch, keys, include_current, has_blocks
):
    monkeypatch.setattr(running, "BLOCK_BITS", 3)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    df = spark.createDataFrame(generate_timed_rows(6), TIMED_SCHEMA).withColumn(
        "id", col("id") - 100
    )
    value = when(col("id") % 11 == 0, unix_seconds("event_time"))
    measures = {
        "sum": running.running_sum(value),
        "min": running.running_min(value),
        "max": running.running_max(value),
    }
    block_id = running.get_block_id("id") if has_blocks else None

    window = (
        Window.partitionBy(*keys)
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, include_current - 1)
    )
    expected_df = df.withColumns(
        {
            name: measure.aggregate(value).over(window)
            for name, measure in measures.items()
        }
    )
    actual_df = running.with_running_aggregates(
        df, keys, ["id"], measures, include_current, block_id
    )
    assert collect_sorted_values(
        actual_df, *actual_df.columns
    ) == collect_sorted_values(expected_df, *expected_df.columns)


def test_row_numbering_distributes_single_group_across_partitions(
    spark, monkeypatch, sixteen_tasks
):
    monkeypatch.setattr(running, "BLOCK_BITS", 7)
    numbered_df = running.with_row_number(
        spark.range(20_000).withColumn("tie", col("id") % 2), [], ["tie"], "number"
    )
    assert collect_sorted_values(numbered_df, "tie", "number") == [
        (i // 10_000, i + 1) for i in range(20_000)
    ]
    assert max_partition_size(numbered_df) < 3_000


def test_as_of_join_selects_latest_version_at_or_before_event(spark):
    events, versions = (
        [row for row in generate_timed_rows(seed) if row[2]] for seed in (7, 8)
    )
    versions_df = spark.createDataFrame(versions, TIMED_SCHEMA).toDF(
        "number", "key", "since"
    )
    joined_df = join_as_of(
        spark.createDataFrame(events, TIMED_SCHEMA),
        versions_df,
        ["key"],
        ["since", "number"],
        "version",
    )
    expected = [
        (
            event[0],
            max(
                (
                    (version[2], version[0])
                    for version in versions
                    if is_within_window(event, version, 10**6, 0)
                ),
                default=[None] * 2,
            )[1],
        )
        for event in events
    ]
    assert collect_sorted_values(joined_df, "id", "version.number") == expected


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("limit", ["1mb", "100b"])
def test_lookup_matches_native_join_below_and_above_broadcast_threshold(
    spark, how, limit
):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    facts_df = spark.createDataFrame(generate_timed_rows(9), TIMED_SCHEMA)
    lookup_df = materialize(
        spark.createDataFrame(
            [("hot", 1), ("hot", 2), ("a", 3), (None, 4)], "key string, value int"
        )
    )
    expected_df = facts_df.join(lookup_df, "key", how)
    assert collect_sorted_values(
        lookup(facts_df, lookup_df, ["key"], how), *expected_df.columns
    ) == collect_sorted_values(expected_df, *expected_df.columns)


def test_lookup_distributes_identical_hot_key_rows_across_partitions(
    spark, sixteen_tasks
):
    facts_df = spark.range(30_000).select(
        when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("id")
    )
    assert (
        max_partition_size(lookup(facts_df, materialize(spark.range(30_000)), ["id"]))
        < 3_000
    )


def test_hot_key_detection_finds_all_hot_keys_with_few_false_positives(spark):
    keys_df = spark.range(20_000).select(
        when(col("id") % 50 < 2, col("id") % 50).otherwise(col("id")).alias("id")
    )
    candidates = collect_sorted_values(
        keys_df.filter(is_hot_key_candidate(keys_df, ["id"], 0.02)).distinct(), "id"
    )
    assert candidates[:2] == [0, 1] and len(candidates) <= 50


def test_deduplication_keeps_one_row_per_key_per_arrow_batch_and_all_null_keys(spark):
    row_id = col("id")
    key = when(row_id % 1000 == 1, row_id).when(row_id % 1000 > 1, 0)
    key_counts = Counter(
        collect_sorted_values(
            deduplicate_within_arrow_batches(
                spark.range(30_000, numPartitions=1).withColumn("key", key), "key"
            ),
            "key",
        )
    )
    assert key_counts == {0: 3, None: 30, **dict.fromkeys(range(1, 30_000, 1000), 1)}


def test_ranking_groups_null_keys_and_ranks_null_values_lowest(spark):
    df = spark.createDataFrame(
        [("a", 1), ("a", 3), ("a", 2), ("a", None), (None, None)],
        "key string, value int",
    )
    assert collect_sorted_values(
        get_latest_per_group(df, ["key"], ["value"]), "key", "value"
    ) == [(None, None), ("a", 3)]
    top_df = get_top_n_per_group(df, ["key"], [desc("value")], 2, "rank")
    assert collect_sorted_values(top_df, "key", "rank", "value") == [
        (None, 1, None),
        ("a", 1, 3),
        ("a", 2, 2),
    ]


def test_connected_components_handle_long_chains_and_stars(spark):
    chain = Random(1).sample(range(200), 200)
    star = range(1000, 1300)
    edges = [
        *pairwise(chain),
        *((1000, leaf) for leaf in star),
        (2000, 2001),
        (2001, 2000),
        (3000, 3000),
    ]
    components_df = graphs.connected_components(
        spark.createDataFrame(edges, "source long, target long")
    )
    members_df = components_df.groupBy("component").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    assert collect_sorted_values(members_df, "nodes") == [
        sorted(chain),
        list(star),
        [2000, 2001],
    ]


def test_page_rank_of_sharded_hub_matches_closed_form(spark, monkeypatch):
    monkeypatch.setattr(graphs, "EDGES_PER_SHARD", 4)
    edges_df = spark.range(1, 21).select(
        lit(0).alias("source"), col("id").alias("target"), lit(1).alias("weight")
    )
    scores = dict(
        collect_sorted_values(
            graphs.page_rank(spark.range(21).toDF("node"), edges_df), "node", "score"
        )
    )
    hub_score = 1 / (21 + 0.85)
    assert scores == pytest.approx(
        {0: hub_score, **dict.fromkeys(range(1, 21), (1 - hub_score) / 20)}, rel=0.001
    )
