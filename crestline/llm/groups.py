"""Group aggregates and running sums that tolerate heavily skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def salt_bits(df: DataFrame) -> int:
    """Return the number of salt bits that gives a few salt buckets per shuffle partition."""
    return (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")).bit_length() + 1
    )


@dataclass(frozen=True, eq=False)
class SaltedGroups:
    """Aggregate rows on the ``by`` column and attach the results with a salted join.

    Unlike a window, this never shuffles a whole group to one task: totals are pre-aggregated, then
    replicated once per salt value in the group. Salts are hashed from the ``spread_by`` column.
    """

    rows: DataFrame
    by: str
    spread_by: str

    def totals(self, **aggregates: Column) -> DataFrame:
        """Return one row per group, with its aggregates and salt values."""
        agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
        return (
            self._salted()
            .groupBy(self.by)
            .agg(*agg_exprs, F.collect_set("salt").alias("salt"))
        )

    def rows_with(self, totals_df: DataFrame) -> DataFrame:
        """Inner join the rows to ``totals_df`` on the group key and salt."""
        replicated_df = totals_df.withColumn("salt", F.explode("salt")).hint("merge")
        return self._salted().join(replicated_df, [self.by, "salt"]).drop("salt")

    def rows_with_totals(self, **aggregates: Column) -> DataFrame:
        """Add each group's aggregates to its rows."""
        return self.rows_with(self.totals(**aggregates))

    def _salted(self) -> DataFrame:
        n_salts = F.lit(1 << salt_bits(self.rows))
        return self.rows.withColumn("salt", F.pmod(F.hash(self.spread_by), n_salts))


def with_exclusive_prefix_sum(
    df: DataFrame,
    group_col: str,
    bucket: Column,
    order_cols: Sequence[str],
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the sum of ``amount`` over the preceding rows in each row's group.

    ``bucket`` must be non-decreasing when rows are sorted by ``order_cols``. Buckets are summed in
    parallel, and only their totals are shuffled to a single task per group.
    """
    bucketed_df = df.withColumns({"stretch": bucket, "amount": amount})

    def sum_preceding(window: Window) -> Column:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum("amount").over(running_window) - F.col("amount")

    bucket_offsets_df = (
        bucketed_df.groupBy(group_col, "stretch")
        .agg(F.sum("amount").alias("amount"))
        .select(
            group_col,
            "stretch",
            sum_preceding(Window.partitionBy(group_col).orderBy("stretch")).alias(
                "carried"
            ),
        )
    )
    sum_in_bucket = sum_preceding(
        Window.partitionBy(group_col, "stretch").orderBy(*order_cols)
    )
    return bucketed_df.join(
        bucket_offsets_df.hint("merge"), [group_col, "stretch"]
    ).select(*df.columns, (F.col("carried") + sum_in_bucket).alias(output_col))
