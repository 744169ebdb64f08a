"""Product recommendations based on what similar customers viewed and ordered.

Communities are detected by label propagation on the customer-product graph (Raghavan, Albert and Kumara, 2007).
Products are ranked per community, and each customer gets the top ones they have not interacted with. No
customer-customer or product-product pairs are generated, so every step is linear in the number of interactions.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    log,
    sequence,
    sqrt,
    struct,
)

from tillflow.events import filter_events
from tillflow.models.training import TRAINING_CUTOFF, arrived_before
from tillflow.operators.lookup import lookup
from tillflow.operators.ranking import get_top_n_per_group
from tillflow.operators.running import with_row_number
from tillflow.schemas import CONVERSION_KEY, ORDER, VIEW
from tillflow.sinks.tables import publish
from tillflow.sources.tables import read_table
from tillflow.storage import materialize, resolve_work_folder

# A product needs roughly this many customers to be a reliable initial community label.
MAX_SEED_PRODUCTS = 20
# In a community's ranking, global popularity carries the weight of this many members.
GLOBAL_POPULARITY_WEIGHT = 8
RANKS_PER_BLOCK = 4096


def count_interactions(records_df: DataFrame) -> DataFrame:
    """Count the view and order records for each customer-product pair."""
    interactions_df = (
        filter_events(records_df, [VIEW, ORDER], *CONVERSION_KEY)
        .select(*CONVERSION_KEY)
        .dropna()
    )
    return interactions_df.groupBy(*CONVERSION_KEY).agg(count("*").alias("touches"))


def recommend_products(
    interactions_df: DataFrame, top_n: int = 5, num_iterations: int = 2
) -> DataFrame:
    """Return each customer's ``top_n`` highest-scoring unseen products, or all of them if fewer remain.

    A product's score is the number of community members who interacted with it, plus a small global popularity term.
    """
    interactions_df = materialize(interactions_df)
    num_customers = interactions_df.select("customer_id").distinct().count()
    products_df = interactions_df.groupBy("product_id").agg(count("*").alias("reach"))
    products_df = materialize(
        products_df.withColumn("share", col("reach") / num_customers)
    )
    interactions_df = materialize(lookup(interactions_df, products_df, ["product_id"]))
    members_df = _assign_communities(interactions_df, num_iterations)

    rankings_df = _rank_products(interactions_df, members_df, products_df)
    candidates_df = lookup(
        _generate_candidate_ranks(members_df, top_n),
        rankings_df,
        ["list", "place"],
        "inner",
    )
    unseen_df = (
        candidates_df.unionByName(interactions_df, allowMissingColumns=True)
        .groupBy(*CONVERSION_KEY)
        .agg(F.max("score").alias("score"), count("touches").alias("touched"))
        .filter(col("touched") == 0)
    )
    top_n_df = get_top_n_per_group(
        unseen_df,
        ["customer_id"],
        [desc("score"), "product_id"],
        top_n,
        "suggestion_rank",
    )
    return top_n_df.select("customer_id", "suggestion_rank", "product_id", "score")


def _assign_communities(interactions_df: DataFrame, num_iterations: int) -> DataFrame:
    """Return (customer_id, taste, links): each customer's community label (a product id) and distinct product count."""
    edge_weight = sqrt("touches")
    # IDF weighting: a product that every customer interacts with says nothing about preferences.
    tf_idf = edge_weight * -log("share")
    seed_weight = tf_idf * col("reach") / (col("reach") + MAX_SEED_PRODUCTS)
    members_df = _select_majority_label(
        interactions_df.withColumn("taste", col("product_id")),
        "customer_id",
        seed_weight,
    )
    for _ in range(num_iterations):
        product_labels_df = _select_majority_label(
            lookup(interactions_df, members_df, ["customer_id"]),
            "product_id",
            edge_weight,
        )
        members_df = _select_majority_label(
            lookup(interactions_df, product_labels_df, ["product_id"]),
            "customer_id",
            tf_idf,
        )
    return members_df


def _select_majority_label(
    edges_df: DataFrame, node_key: str, weight: Column
) -> DataFrame:
    """Select each node's highest-weighted label. Weights are summed as integers to be independent of row order."""
    label_weights_df = edges_df.groupBy(node_key, "taste").agg(
        F.sum(ceil(weight * 1000)).alias("weight"), count("*").alias("links")
    )
    top_label = F.max(struct("weight", "taste"))["taste"]
    return materialize(
        label_weights_df.groupBy(node_key).agg(
            top_label.alias("taste"), F.sum("links").alias("links")
        )
    )


def _rank_products(
    interactions_df: DataFrame, members_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Return (list, place, product_id, score): a ranking of each community's products, plus a global ranking."""
    member_counts_df = (
        lookup(interactions_df, members_df, ["customer_id"])
        .groupBy("taste", "product_id", "share")
        .count()
    )
    scores_df = member_counts_df.unionByName(
        products_df, allowMissingColumns=True
    ).select(
        struct("taste").alias("list"),
        "product_id",
        (coalesce("count", lit(0)) + GLOBAL_POPULARITY_WEIGHT * col("share")).alias(
            "score"
        ),
    )
    return with_row_number(scores_df, ["list"], [desc("score"), "product_id"], "place")


def _generate_candidate_ranks(members_df: DataFrame, top_n: int) -> DataFrame:
    """Return (customer_id, list, place) for the top ranks of the customer's community ranking and the global ranking.

    A customer who interacted with k products has ``top_n`` unseen ones within the first k + top_n ranks, so lower
    ranks can be pruned. The ranks of very active customers are split into blocks to limit skew.
    """
    max_rank = col("links") + top_n
    blocks_df = members_df.withColumn(
        "first", explode(sequence(lit(1), max_rank, lit(RANKS_PER_BLOCK)))
    )
    ranks = sequence("first", least(col("first") + RANKS_PER_BLOCK - 1, max_rank))
    ranking_keys = array(
        struct("taste"), struct(lit(None).cast("string").alias("taste"))
    )
    repartitioned_df = blocks_df.repartition("customer_id", "first").withColumn(
        "list", explode(ranking_keys)
    )
    return repartitioned_df.select("customer_id", "list", explode(ranks).alias("place"))


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Publish five unseen products per customer, and flag those the customer interacted with after the cutoff."""
    records_df = read_table(spark, data_dir, "event_records")
    recommendations_df = recommend_products(
        count_interactions(records_df.filter(arrived_before(cutoff)))
    )
    published_df = publish(
        recommendations_df, resolve_work_folder(spark, work_dir) / "suggestions"
    )
    holdout_df = count_interactions(records_df.filter(~arrived_before(cutoff)))
    is_hit = col("touches").isNotNull().alias("hit")
    return published_df.join(holdout_df, list(CONVERSION_KEY), "left").select(
        *published_df.columns, is_hit
    )
