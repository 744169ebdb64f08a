"""Extract the main text of web pages using per-host consensus.

Scoring a single page is unreliable because a long sidebar can outscore a short article. Pages on the same host share
templates, so each page votes for the path of its best container, Spark aggregates the votes per host, and every page
is parsed again using its host's top paths.
"""

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    row_number,
    sort_array,
    struct,
)
from pyspark.sql.types import StringType, StructType

from tillflow.llm.batches import split_batches
from tillflow.llm.documents import text_or_empty
from tillflow.llm.html_containers import ScoredPage
from tillflow.llm.urls import url_host
from tillflow.storage import materialize

# A path needs MIN_VOTES votes and MIN_VOTE_SHARE of the votes for its host's top path. A host keeps at most MAX_PATHS.
MIN_VOTES = 2
MIN_VOTE_SHARE = 0.1
MAX_PATHS = 8


def find_consensus_paths(pages: DataFrame) -> DataFrame:
    """Return (host, paths) for each host with consensus paths. Paths are ordered by descending votes, then by name.

    Every row votes, including duplicates, unless it has no host or its best container is the body.
    """
    host_pages_df = pages.select(
        url_host().alias("host"), text_or_empty("html").alias("html")
    ).filter(col("host") != "")
    votes_df = host_pages_df.mapInArrow(
        _count_path_votes, "host string, path string, votes long"
    )
    totals_df = votes_df.groupBy("host", "path").agg(F.sum("votes").alias("votes"))
    # Spark also applies this window limit before the shuffle, so a host with many paths does not cause skew.
    host_window = Window.partitionBy("host").orderBy(desc("votes"), "path")
    ranked_df = totals_df.filter(col("votes") >= MIN_VOTES).withColumn(
        "place", row_number().over(host_window)
    )
    top_by_host = ranked_df.filter(col("place") <= MAX_PATHS).groupBy("host")
    top_paths_df = top_by_host.agg(
        sort_array(collect_list(struct("place", "votes", "path"))).alias("leading")
    )
    consensus = F.filter(
        "leading",
        lambda entry: entry["votes"] >= MIN_VOTE_SHARE * col("leading")[0]["votes"],
    )
    return top_paths_df.select("host", consensus["path"].alias("paths"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return (page_id, url, text, path) for every row of ``pages`` (page_id, url, html).

    ``text`` contains the article's blocks in document order, joined by two newlines, with character references decoded
    and whitespace collapsed. Menus, headers, footers, sidebars, notices, ads, forms, scripts and reader comments are
    excluded. ``path`` is the consensus path that was used. If none matches or the page has no host, it is null and
    the page's own best container is used instead.

    Null or empty HTML gives empty text. Malformed markup is parsed on a best-effort basis, with no limit on page
    length or depth. Null IDs and URLs pass through, duplicate rows are preserved, other columns are ignored,
    and empty input gives an empty result.

    The materialized consensus paths are broadcast if they fit the session's threshold, which avoids shuffling HTML.
    Otherwise, adaptive query execution splits skewed hosts in the join.
    """
    host_pages_df = pages.select(
        "page_id", "url", url_host().alias("host"), text_or_empty("html").alias("html")
    )
    joined_df = host_pages_df.join(
        materialize(find_consensus_paths(pages)), "host", "left"
    ).drop("host")
    schema = (
        StructType(joined_df.schema[:2].fields)
        .add("text", StringType())
        .add("path", StringType())
    )
    return joined_df.mapInArrow(_extract_text_batches, schema)


def _count_path_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "html"):
        paths = (
            page.path_of(page.best_container())
            for page in map(ScoredPage, batch["html"].to_pylist())
        )
        votes = Counter(zip(batch["host"].to_pylist(), paths))
        if records := [
            {"host": host, "path": path, "votes": count}
            for (host, path), count in votes.items()
            if path
        ]:
            yield pa.RecordBatch.from_pylist(records)


def _extract_text_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "html"):
        pages = zip(batch["html"].to_pylist(), batch["paths"].to_pylist())
        texts, matched_paths = zip(
            *(ScoredPage(html).main_text(paths or ()) for html, paths in pages)
        )
        output_batch = batch.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )
        yield output_batch.append_column("path", pa.array(matched_paths, pa.string()))
