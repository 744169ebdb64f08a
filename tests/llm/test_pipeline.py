import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from tests.llm.corpus import (
    collect_multiset,
    brute_force_components,
    create_documents_df,
    get_executed_plan,
    preserves_conflicting_columns,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tillflow.llm.fingerprints import with_fingerprints
from tillflow.llm.queries import (
    document_shards,
    exact_duplicate_groups,
    read_corpus_table,
    url_verdicts,
)
from tillflow.storage import materialize


def test_each_stage_transforms_previous_stage_output(spark, sample, sample_dir):
    stage_dfs = [read_corpus_table(spark, sample_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], sample_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    quality_filtered, exact_deduped, near_deduped = (
        dict(df.select("doc_id", "text").collect()) for df in stage_dfs[1:4]
    )

    confusion_matrix = Counter(
        (row["quality"], row["doc_id"] in quality_filtered) for row in sample["labels"]
    )
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
    )
    min_id_by_text = {
        re.sub(r"[ \t-\r]+", " ", text): doc_id
        for doc_id, text in sorted(quality_filtered.items(), reverse=True)
    }
    assert set(exact_deduped) == set(min_id_by_text.values()) < set(quality_filtered)
    assert (
        set(near_deduped)
        == set(brute_force_components(exact_deduped.items(), 5, 80).values())
        < set(exact_deduped)
    )
    copy_counts = collect_multiset(stage_dfs[4], "doc_id")
    assert set(copy_counts.values()) >= {1, 2} and {
        doc_id for (doc_id,) in copy_counts
    } < set(near_deduped)
    assert collect_multiset(stage_dfs[5], "doc_id") == copy_counts
    assert collect_multiset(corpus_pipeline.run(spark, sample_dir)) == collect_multiset(
        stage_dfs[5]
    )


@pytest.mark.parametrize(
    "name, stage",
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, sample_dir, name, stage
):
    documents_df = with_conflicting_columns(
        create_documents_df(spark, make_edge_case_rows()), "score", "kept", "n_tokens"
    )
    result_df = materialize(stage(spark, documents_df, sample_dir))
    if stage is corpus_pipeline.encode_tokens:
        assert collect_multiset(result_df, "doc_id") == collect_multiset(
            documents_df, "doc_id"
        )
    else:
        assert (
            result_df.dtypes == documents_df.dtypes
            and preserves_conflicting_columns(result_df, documents_df)
        )
    assert stage(spark, documents_df.limit(0), sample_dir).collect() == []


def fingerprinted(spark, data_dir):
    return with_fingerprints(read_corpus_table(spark, data_dir, "documents"))


@pytest.mark.parametrize(
    "job", [url_verdicts, fingerprinted, document_shards, exact_duplicate_groups]
)
def test_plans_avoid_python_execution_and_cross_joins(
    spark, sample_dir, monkeypatch, job
):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    plans.append(get_executed_plan(job(spark, sample_dir)))
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", "".join(plans)
    )
