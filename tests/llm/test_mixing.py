import math
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import (
    collect_multiset,
    create_documents_df,
    preserves_conflicting_columns,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tillflow.llm.mixing import assign_cyclic_weights, mix_documents, build_mix_plan
from tillflow.llm.queries import SOURCE_WEIGHTS, plan_source_mix
from tillflow.operators import running


def compute_expected_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: SOURCE_WEIGHTS[n % 3] for n, source in enumerate(sorted_sources)}
    targets = {}
    while weights:
        budget_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * budget_per_weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * budget_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]
    return targets


def assert_valid_mix_plan(plan_df, rows):
    expected_sizes = Counter(
        (doc_id, len(split_words(text)), source) for doc_id, text, source in rows
    )
    assert collect_multiset(plan_df, "doc_id", "size", "source") == expected_sizes
    rows_by_source = defaultdict(list)
    for row in plan_df.collect():
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in compute_expected_targets(sizes).items():
        source_rows, expected_copies = rows_by_source[source], target / max(
            sizes[source], 1
        )
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert all(
            math.floor(expected_copies) <= row.copies <= math.ceil(expected_copies)
            for row in source_rows
        )
        assert all(row.taken == row.size * row.copies for row in source_rows)
        assert abs(sum(row.taken for row in source_rows) - target) <= 2 * max(
            row.size for row in source_rows
        )


def make_skewed_rows():
    sources = ["hot"] * 12 + [
        "B",
        "B",
        "a",
        "é",
        "😀",
        "\uffff",
        None,
        "mid",
        "mid",
        "mid",
    ]
    rows = [
        (n, generate_text(n, 1 + n * 37 % 90), sources[n % len(sources)])
        for n in range(660)
    ]
    return [*rows, (700, "tiny source", "A"), (701, "", "wordless")]


def test_sample_plan_meets_targets(spark, sample, sample_dir):
    rows = [(row["doc_id"], row["text"], row["source"]) for row in sample["documents"]]
    assert_valid_mix_plan(plan_source_mix(spark, sample_dir), rows)


@pytest.mark.parametrize(
    "rows",
    [make_skewed_rows(), make_edge_case_rows(), [(1, None, None)], []],
    ids=["uneven", "odd", "no words", "empty"],
)
def test_capped_targets_are_met(spark, rows):
    df = create_documents_df(spark, rows)
    assert_valid_mix_plan(
        build_mix_plan(df, assign_cyclic_weights(df, SOURCE_WEIGHTS)), rows
    )


def test_plan_depends_on_seed_but_not_partitioning(spark, monkeypatch):
    df = create_documents_df(spark, make_skewed_rows())
    weights_df = assign_cyclic_weights(df, SOURCE_WEIGHTS)
    baseline = collect_multiset(build_mix_plan(df, weights_df))
    assert collect_multiset(build_mix_plan(df, weights_df, seed=1)) != baseline
    monkeypatch.setattr(running, "BLOCK_BITS", 3)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    assert collect_multiset(build_mix_plan(df.repartition(7), weights_df)) == baseline


def test_excludes_sources_without_positive_weight(spark):
    df = create_documents_df(
        spark, [(n, "two words", "abcd"[n % 4]) for n in range(40)]
    )
    weights_df = spark.createDataFrame(
        [("a", 1.0), ("a", 1.0), ("b", None), ("c", -1.0)],
        "source string, weight double",
    )
    assert collect_multiset(
        mix_documents(df, weights_df, budget_share=0.5), "source"
    ) == {("a",): 20}


def test_output_row_counts_match_plan(spark):
    df = with_conflicting_columns(
        create_documents_df(spark, make_edge_case_rows() + make_skewed_rows()[20:])
    )
    weights_df = assign_cyclic_weights(df, SOURCE_WEIGHTS)
    mixed_df = mix_documents(df, weights_df)
    planned_counts = Counter()
    for row in build_mix_plan(df, weights_df).collect():
        planned_counts[row.doc_id, row.source] += row.copies
    assert collect_multiset(mixed_df, "doc_id", "source") == +planned_counts
    assert mixed_df.columns == df.columns and preserves_conflicting_columns(
        mixed_df, df
    )


def test_heavily_duplicated_row_is_sampled_like_other_rows(spark):
    rows = [(7, generate_text(0, 50), "b")] * 300 + [
        (n, generate_text(n, 50), "aaab"[n % 4]) for n in range(10, 610)
    ]
    df = create_documents_df(spark, rows)
    weights_df = assign_cyclic_weights(df, SOURCE_WEIGHTS)
    plan_df = build_mix_plan(df, weights_df)
    assert_valid_mix_plan(plan_df, rows)
    planned_counts = Counter(
        (row.doc_id,) for row in plan_df.collect() for _ in range(row.copies)
    )
    assert collect_multiset(mix_documents(df, weights_df), "doc_id") == planned_counts
