"""Small test corpora and reference implementations to check the operators against."""

import random
import re
import string
from collections import Counter
from itertools import combinations

DOCUMENT_SCHEMA = "doc_id long, text string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key row place content range run first hash slot size words copies weight target source_key count leader root "
    "core tile places registers word label counts bad pages paths votes _salt _block col a.b "
    "origin salt at_border _metadata"
).split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed, num_words=120):
    """Generate sentences of synthetic words mixed with common stop words."""
    rng = random.Random(seed)
    syllables = "an be cor di en fa gu her in jo ka lem mo ne or pi qua re st th un ve wi".split()

    def generate_word():
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "to", "in"])
        return "".join(rng.choices(syllables, k=rng.randint(1, 4))) + (
            "." if rng.random() < 0.1 else ""
        )

    return " ".join(generate_word() for _ in range(num_words))


def mutate_text(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def create_documents_df(spark, rows):
    """Create a DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    return spark.createDataFrame([(*row, "web")[:3] for row in rows], DOCUMENT_SCHEMA)


def make_edge_case_rows():
    """Return rows with nulls in every column, empty, blank and very long texts, ties, and duplicate rows and ids."""
    long_text = generate_text("long", 60_000)
    return [
        (1, generate_text(1), "web"),
        (1, generate_text(1), "web"),
        (2, generate_text(1), "books"),
        (3, None, "web"),
        (4, "", None),
        (5, " \t\n", "web"),
        (6, long_text, "books"),
        (7, long_text + " end", None),
        (8, "x" * 300_000, "web"),
        (9, "naïve 😀 ΟΔΟΣ a\u00a0b \x00", "wéb"),
        (10, generate_text(2), "web"),
        (10, generate_text(3), "web"),
        (None, generate_text(4), "web"),
        (None, None, None),
        (-(2**63), generate_text(5), ""),
        (2**63 - 1, "one", "web"),
    ]


def with_conflicting_columns(df, *extra_names):
    extra_columns = (
        f"'mine' AS `{name}`" for name in (*CONFLICTING_COLUMN_NAMES, *extra_names)
    )
    return df.selectExpr("*", "map('k', 1) AS settings", *extra_columns)


def preserves_conflicting_columns(result_df, input_df):
    values = {
        row[name] for row in result_df.collect() for name in CONFLICTING_COLUMN_NAMES
    }
    return set(input_df.columns) <= set(result_df.columns) and values == {"mine"}


def collect_multiset(df, *columns):
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def get_executed_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_shingles(text, width):
    words = split_words((text or "").translate(_LOWER))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_components(rows, width, threshold_pct):
    """Map each doc_id to the smallest id in its connected component, comparing all (doc_id, text) rows pairwise."""
    shingle_sets = {doc_id: get_shingles(text, width) for doc_id, text in rows}
    components = {doc_id: doc_id for doc_id in shingle_sets}
    for (left_id, left_shingles), (right_id, right_shingles) in combinations(
        shingle_sets.items(), 2
    ):
        min_size, max_size = sorted((len(left_shingles), len(right_shingles)))
        if (
            components[left_id] != components[right_id]
            and 100 * min_size >= threshold_pct * max_size
        ):
            overlap = len(left_shingles & right_shingles)
            if overlap and 100 * overlap >= threshold_pct * (
                len(left_shingles) + len(right_shingles) - overlap
            ):
                low, high = sorted((components[left_id], components[right_id]))
                components = {
                    doc_id: low if label == high else label
                    for doc_id, label in components.items()
                }
    return components
