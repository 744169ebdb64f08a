from collections import Counter

import duckdb
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    collect_multiset,
    create_documents_df,
    get_executed_plan,
    preserves_conflicting_columns,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tillflow.llm import exact_dedup
from tillflow.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tillflow.llm.queries import (
    EXACT_DUPLICATE_GROUPS_SQL,
    exact_duplicate_groups,
    read_corpus_table,
)


def stated(df):
    with duckdb.connect() as conn:
        conn.register("documents", df.toArrow())
        return Counter(conn.sql(EXACT_DUPLICATE_GROUPS_SQL).fetchall())


def get_expected_kept_ids(df):
    return Counter(
        (doc_id,) for doc_id, _, _, is_kept, _ in stated(df).elements() if is_kept
    )


def make_skewed_rows():
    """Return rows where a third share one text and another third differ only after a long common prefix."""
    prefix = generate_text("start")
    return [
        (n * 7919 % 1009, (prefix, f"{prefix} {n % 40}", generate_text(n))[n % 3])
        for n in range(900)
    ]


def make_duplicate_rows():
    """Return rows where a third are duplicates of a single row with a null id."""
    return [
        (n, generate_text(n)) if n % 3 else (None, generate_text("again"))
        for n in range(900)
    ]


def test_sample_groups_match_reference_sql(spark, sample_dir):
    assert collect_multiset(exact_duplicate_groups(spark, sample_dir)) == stated(
        read_corpus_table(spark, sample_dir, "documents")
    )


@pytest.mark.parametrize(
    "rows",
    [make_edge_case_rows(), make_skewed_rows(), make_duplicate_rows(), []],
    ids=["odd", "crowded", "repeated", "empty"],
)
@pytest.mark.parametrize("ranges", [1, 50])
def test_groups_are_independent_of_range_count(spark, rows, ranges):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    df = create_documents_df(spark, rows)
    assert collect_multiset(find_exact_duplicates(df, ranges).drop("key")) == stated(df)


def test_normalizes_only_ascii_whitespace_runs(spark):
    texts = [
        "a b",
        "a \t\r\n\x0b\x0cb",
        "a\nb",
        "a  b",
        " a b",
        "a b ",
        "A b",
        "a\u00a0b",
    ]
    keep_ids = dict(
        find_exact_duplicates(create_documents_df(spark, enumerate(texts)))
        .select("doc_id", "keep_id")
        .collect()
    )
    assert [keep_ids[n] for n in range(len(texts))] == [0, 0, 0, 0, 4, 5, 6, 7]


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_text_place", lambda content: lit("00"))
    df = create_documents_df(spark, make_skewed_rows())
    assert collect_multiset(find_exact_duplicates(df, 20).drop("key")) == stated(df)
    assert collect_multiset(
        drop_exact_duplicates(df, 20), "doc_id"
    ) == get_expected_kept_ids(df)


@pytest.mark.parametrize(
    "rows", [make_skewed_rows(), make_duplicate_rows()], ids=["own ids", "no ids"]
)
def test_large_duplicate_group_is_distributed_across_ranges(spark, rows):
    ranged_df, _ = exact_dedup._assign_ranges(
        create_documents_df(spark, rows), 30, "doc_id"
    )
    assert max(collect_multiset(ranged_df, "range").values()) < 900 / 8


def test_range_count_scales_with_input_size(spark, monkeypatch):
    monkeypatch.setattr("tillflow.storage.TASK_BYTES", 5000)
    dfs = (
        create_documents_df(spark, [(n, generate_text(n)) for n in range(count)])
        for count in (100, 400)
    )
    small_count, large_count = (
        exact_dedup._assign_ranges(df, None, "doc_id")[1].count for df in dfs
    )
    assert 3 < small_count < large_count / 2


@pytest.mark.parametrize(
    "rows",
    [make_edge_case_rows(), make_skewed_rows(), make_duplicate_rows()],
    ids=["odd", "crowded", "repeated"],
)
def test_dedup_keeps_expected_rows_without_join(spark, rows):
    df = create_documents_df(spark, rows)
    deduped_df = drop_exact_duplicates(df, 7)
    assert collect_multiset(deduped_df, "doc_id") == get_expected_kept_ids(df)
    plan = get_executed_plan(deduped_df)
    assert "Join" not in plan and "row_number(), 1, Partial" in plan


def test_dedup_keeps_one_complete_row_per_group(spark):
    df = with_conflicting_columns(
        create_documents_df(spark, make_edge_case_rows()), "kept", "keep_id"
    )
    deduped_df = drop_exact_duplicates(df)
    assert deduped_df.columns == df.columns and preserves_conflicting_columns(
        deduped_df, df
    )
    expected_ids = [1, 3, 5, 6, 7, 8, 9, 10, 10, None, -(2**63), 2**63 - 1]
    assert collect_multiset(deduped_df, "doc_id") == Counter(
        (doc_id,) for doc_id in expected_ids
    )
