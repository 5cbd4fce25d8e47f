"""Building blocks for column expressions over arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and bind it for reuse in ``body``.

    Spark otherwise re-evaluates an expression at every reference inside a lambda.
    """
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def prefix_scan(
    array_col: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute an inclusive prefix scan of an integer array, such as a running sum or maximum.

    The stride doubles on each pass. Appending results one at a time would instead copy the array
    once per element.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(values: Column) -> Column:
        exponents = F.sequence(
            F.lit(0), F.floor(F.log2(F.size(values) + 1)).cast("int")
        )
        return F.aggregate(exponents, values, scan_step)

    return let(array_col.cast("array<int>"), scan)
