"""Helpers for running jobs end to end on test datasets and comparing the results with their reference SQL."""

import inspect
import math
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tests.records import get_formatted_plan, collect_rows
from tillflow.schemas import TABLE_SCHEMAS
from tillflow.sql_specs import build_spec_sql
from tillflow.streaming.job import Setup

# sample: the sample tables, with the job's defaults.
# awkward: edge-case rows with broadcast joins disabled. Streaming jobs run four batches and restart after the second.
# empty: tables without rows.
DATASETS = ("sample", "awkward", "empty")


def to_multiset(rows: Iterable[dict], columns: Sequence[str]) -> Counter:
    """Return a multiset of the rows projected to ``columns``, with floats rounded to nine significant digits."""

    def normalize(value):
        if isinstance(value, float):
            return "NaN" if math.isnan(value) else float(f"{value:.9g}")
        return value

    return Counter(tuple(normalize(row[column]) for column in columns) for row in rows)


def run_reference_sql(job: Callable, data_dir: Path) -> pa.Table:
    """Run the job's reference SQL in DuckDB and return the result."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        return pa.table(connection.sql(build_spec_sql(job)))


@dataclass(frozen=True)
class Outcome:
    """The output and query plans from running a job on one dataset."""

    job: Callable
    shop: str
    data_dir: Path
    columns: list[str]
    plan: str
    rows: list[dict]
    stream_plans: list[str]
    work_dir: Path

    def stated(self, job: Callable | None = None) -> list[dict]:
        """Return the reference SQL rows for ``job`` (this job by default) on the same dataset."""
        return collect_rows(run_reference_sql(job or self.job, self.data_dir))

    def assert_as_stated(self) -> list[str]:
        """Assert that the rows match the reference SQL result on all of its columns, and return the column names."""
        reference = run_reference_sql(self.job, self.data_dir)
        actual = to_multiset(self.rows, reference.column_names)
        expected = to_multiset(collect_rows(reference), reference.column_names)
        assert {"extra": actual - expected, "missing": expected - actual} == {
            "extra": {},
            "missing": {},
        }
        assert actual or self.shop == "empty"
        return reference.column_names


@dataclass(frozen=True)
class JobTestCase:
    job: Callable
    shop: str

    def __str__(self) -> str:
        return f"{self.job.__name__}-{self.shop}"

    def run(
        self,
        spark: SparkSession,
        data_dir: Path,
        work_dir: Path,
        started_queries: list[StreamingQuery],
    ) -> Outcome:
        """Run the job. The caller must add the session's streaming queries to ``started_queries`` as they start."""
        parameters = inspect.signature(self.job).parameters
        job_kwargs = (
            {"work_dir": str(work_dir)}
            if self.shop == "awkward" and "work_dir" in parameters
            else {}
        )
        if self.shop == "awkward":
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
            if "setup" in parameters:
                self.job(
                    spark, str(data_dir), Setup(str(work_dir), batches=4, stop_after=2)
                )
                job_kwargs = {"setup": Setup(str(work_dir))}
        result_df = self.job(spark, str(data_dir), **job_kwargs)
        stream_plans = [query._jsq.explainInternal(False) for query in started_queries]
        return Outcome(
            self.job,
            self.shop,
            data_dir,
            result_df.columns,
            get_formatted_plan(result_df),
            collect_rows(result_df),
            stream_plans,
            work_dir,
        )


def parametrize_jobs(*jobs: Callable, shops: Sequence[str] = DATASETS):
    """Parametrize a test over each job and dataset, passing the result through the ``outcome`` fixture."""
    test_cases = [JobTestCase(job, dataset) for job in jobs for dataset in shops]
    return pytest.mark.parametrize("outcome", test_cases, indirect=True, ids=str)
