"""Aggregate expressions shared by the sales reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from tillflow.schemas import MONEY_TOTAL


def sum_amounts(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TOTAL)


def sum_counts(count: Column | str) -> Column:
    """Sum the non-null integer counts, returning 0 if there are none."""
    return coalesce(F.sum(count), lit(0))


def order_total_aggregates() -> list[Column]:
    """Return aggregate expressions for the order_count, units and revenue of a group of orders."""
    return [
        F.count("*").alias("order_count"),
        sum_counts("quantity").alias("units"),
        sum_amounts("amount").alias("revenue"),
    ]
