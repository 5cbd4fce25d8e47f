"""Prediction and evaluation outputs shared by the ML jobs."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crestline.sources.folders import output_path
from crestline.sources.tables import write_table


class ModelResult(NamedTuple):
    """The persisted ``predictions`` table and its single-row evaluation ``report``."""

    predictions: DataFrame
    report: DataFrame


def write_model_result(
    predictions: DataFrame, evaluate: Callable[[DataFrame], DataFrame], output: str
) -> ModelResult:
    """Write the predictions, then run ``evaluate`` on them and write the resulting report."""
    stored = write_table(predictions, output_path(predictions, output, "predictions"))
    return ModelResult(
        stored, write_table(evaluate(stored), output_path(stored, output, "report"))
    )


def area_under_roc(df: DataFrame, label_col: str, probability_col: str) -> DataFrame:
    """Return the ``examples`` and ``positives`` counts, and ``roc_area`` if both classes occur.

    Probabilities are bucketed on a log scale, so values within 0.1% of each other may count as
    tied. This leaves at most 46,000 buckets to sort, regardless of the row count.
    """
    bucket = F.floor(1000 * F.log(F.greatest(probability_col, F.lit(1e-20)))).alias(
        "level"
    )
    positives = F.col("hits")
    negatives = F.col("misses")
    negatives_below = F.sum(negatives).over(Window.orderBy("level")) - negatives / 2
    return (
        df.groupBy(bucket)
        .agg(
            F.count_if(label_col).alias("hits"),
            F.count_if(~F.col(label_col)).alias("misses"),
        )
        .withColumn("ordered_pairs", positives * negatives_below)
        .agg(
            F.zeroifnull(F.sum(positives + negatives)).alias("examples"),
            F.zeroifnull(F.sum(positives)).alias("positives"),
            F.try_divide(
                F.sum("ordered_pairs"),
                F.sum(positives).cast("double") * F.sum(negatives),
            ).alias("roc_area"),
        )
    )
