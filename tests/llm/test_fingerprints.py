import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    create_documents_df,
    mutate_text,
    get_executed_plan,
    preserves_conflicting_columns,
    make_edge_case_rows,
    generate_text,
    get_shingles,
    with_conflicting_columns,
)
from tillflow.llm.fingerprints import (
    containment,
    merge,
    resemblance,
    scaled_sketch,
    with_fingerprints,
)


def compute_similarities(spark, pairs, fraction):
    df = spark.createDataFrame(pairs, "one string, other string")
    sketches_df = df.select(
        *(scaled_sketch(name, fraction).alias(name) for name in df.columns)
    )
    return sketches_df.select(
        containment("one", "other"), resemblance("one", "other")
    ).collect()


def test_full_sketch_gives_exact_similarities(spark):
    pairs = [
        (
            generate_text(n),
            mutate_text(generate_text(n), n, n) + " " + generate_text("tail", 10 * n),
        )
        for n in range(12)
    ]
    pairs += [("Two Words", "two\nwords"), ("two words", "words two")]
    for (left_text, right_text), actual in zip(
        pairs, compute_similarities(spark, pairs, 1.0)
    ):
        left = get_shingles(left_text, 5)
        right = get_shingles(right_text, 5)
        assert actual == (
            len(left & right) / len(left),
            len(left & right) / len(left | right),
        )


def test_sketch_contains_all_hashes_below_threshold(spark):
    df = create_documents_df(spark, [(1, generate_text(1, 8000))])
    full_sketch, sampled_sketch = df.select(
        scaled_sketch("text", 1.0), scaled_sketch("text", 1 / 8)
    ).first()
    assert sampled_sketch == [value for value in full_sketch if value < 2**60]
    assert len(sampled_sketch) == pytest.approx(len(full_sketch) / 8, rel=0.1)


def test_containment_detects_passage_in_100x_longer_text(spark):
    passage = generate_text("passage", 500)
    book = " ".join(
        [generate_text("before", 25_000), passage, generate_text("after", 25_000)]
    )
    pairs = [
        (passage, book),
        (f"{passage} {generate_text('more', 500)}", book),
        (generate_text("other", 500), book),
    ]
    contained, partial, disjoint = compute_similarities(spark, pairs, 1 / 8)
    assert (
        contained[0] == 1
        and contained[1] < 0.02
        and partial[0] == pytest.approx(0.5, abs=0.15)
        and disjoint[0] == 0
    )


def test_merged_sketches_equal_sketch_of_full_text(spark):
    words = generate_text(1, 2000).split()
    first, second, whole = (
        scaled_sketch(lit(" ".join(part)))
        for part in (words[:1004], words[1000:], words)
    )
    merged, expected = spark.range(1).select(merge(first, second), whole).first()
    assert merged == expected


def test_empty_sketches(spark):
    assert compute_similarities(
        spark, [(None, " "), ("", generate_text(1)), (generate_text(1), None)], 1 / 8
    ) == [(1, 1), (0, 0), (0, 0)]


def test_sketches_edge_case_rows_without_truncation_or_shuffle(spark):
    df = with_conflicting_columns(
        create_documents_df(spark, make_edge_case_rows()), "sketch"
    )
    sketched_df = with_fingerprints(df, fraction=1.0)
    assert [len(row.sketch) for row in sketched_df.collect()] == [
        len(get_shingles(text, 5)) for _, text, _ in make_edge_case_rows()
    ]
    assert preserves_conflicting_columns(
        sketched_df, df
    ) and "Exchange" not in get_executed_plan(sketched_df)
    assert with_fingerprints(create_documents_df(spark, [])).collect() == []
