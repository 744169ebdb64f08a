"""Helpers for array columns that run entirely in the JVM."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    expr,
    get,
    lit,
    log2,
    sequence,
    size,
    transform,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it at each use in a lambda."""
    return transform(array(value), body)[0]


def prefix_sums(values: Column) -> Column:
    """Compute an array's prefix sums with a Hillis-Steele scan. Appending one sum at a time would be quadratic."""

    def scan_step(sums: Column, exponent: Column) -> Column:
        stride = F.pow(lit(2), exponent).cast("int")
        return transform(
            sums,
            lambda total, index: total + coalesce(get(sums, index - stride), lit(0)),
        )

    def scan(initial: Column) -> Column:
        exponents = sequence(lit(0), log2(size(initial) + 1).cast("int"))
        return aggregate(exponents, initial, scan_step)

    return let(values, scan)


def array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def is_in_values(expression: str, values: Sequence[int]) -> Column:
    """Check whether a SQL expression equals any of the integers. ``isin`` would make one JVM call per value."""
    return (
        expr(f"{expression} IN ({', '.join(f'{value:d}L' for value in values)})")
        if values
        else lit(False)
    )
