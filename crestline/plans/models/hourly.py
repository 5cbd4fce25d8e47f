"""Predict an item's views in the next clock hour, and whether it enters the top N, from its history.

Both models are generalised linear models on ratios of view counts, so one model fits rare and
popular items, and low- and high-traffic shops. They are trained on the hours that end by the cutoff
and evaluated on the hours from the cutoff onwards.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crestline.functions.predicates import is_item_view
from crestline.functions.times import HOUR, MINUTE, event_ms, floor_to
from crestline.operators.joins import LookupTable
from crestline.operators.ranking import top_n
from crestline.plans.models.outcome import (
    ModelResult,
    area_under_roc,
    write_model_result,
)
from crestline.plans.presets import TOP_ITEMS
from crestline.sources.folders import output_path
from crestline.sources.scratch import cached, materialize

_HOUR_START = "hour_start_ms"

# An item's view counts over different lookback periods before the predicted hour.
_HISTORY_COLUMNS = (
    "last_views",
    "last_20_minutes",
    "last_5_minutes",
    "two_hours_before",
    "last_day",
    "last_week",
    "same_time_yesterday",
)


def forecast_views(
    events: DataFrame, output: str, *, cutoff_ms: int, hours: int = 24
) -> ModelResult:
    """Forecast hourly views for every item that was viewed in the previous hour.

    The report compares the model's mean absolute error with last-hour and zero baselines.
    """
    examples = _build_hourly_features(events, cutoff_ms, hours)
    last_views = F.col("last_views")
    actual = F.col("actual_views")
    features = {
        name: _log_ratio(F.col(name), last_views) for name in _HISTORY_COLUMNS[1:]
    }
    features |= {"rarity": 1 / last_views, "steadiness": F.log("active_hours")}
    poisson = GeneralizedLinearRegression(
        family="poisson", offsetCol="offset", regParam=1e-4
    )
    labelled = examples.withColumns(
        {"label": actual.cast("double"), "offset": F.log(last_views)}
    )
    predictions = _fit_and_predict(labelled, features, poisson, cutoff_ms, output)
    # The median minimises absolute error, so approximate the Poisson median from the mean.
    mean = F.greatest("prediction", F.lit(0.1))
    median = F.floor(mean + 1 / 3 - 0.02 / mean).cast("double")
    forecasts = predictions.select(
        _HOUR_START, "item_id", last_views, actual, median.alias("forecast")
    )

    def compute_error_metrics(df: DataFrame) -> DataFrame:
        return df.agg(
            F.count("*").alias("forecasts"),
            F.avg(F.abs(actual - F.col("forecast"))).alias("model_error"),
            F.avg(F.abs(actual - last_views)).alias("last_hour_error"),
            F.avg(actual).alias("zero_error"),
        )

    return write_model_result(forecasts, compute_error_metrics, output)


def predict_chart_entries(
    events: DataFrame,
    output: str,
    *,
    cutoff_ms: int,
    hours: int = 24,
    n: int = TOP_ITEMS,
) -> ModelResult:
    """Predict the probability that a viewed item outside an hour's top ``n`` enters it next hour.

    The report gives the area under the ROC curve.
    """
    examples = _unranked_items(
        _build_hourly_features(events, cutoff_ms, hours + 1), n
    ).filter(F.col(_HOUR_START) < cutoff_ms + hours * HOUR)
    features = {
        name: _log_ratio(F.col(name), F.col("bar")) for name in _HISTORY_COLUMNS
    }
    logistic = GeneralizedLinearRegression(family="binomial", regParam=0.01)
    scores = _fit_and_predict(examples, features, logistic, cutoff_ms, output).select(
        _HOUR_START,
        "item_id",
        (F.col("label") > 0).alias("entered"),
        F.col("prediction").alias("score"),
    )
    return write_model_result(
        scores, lambda df: area_under_roc(df, "entered", "score"), output
    )


def _build_hourly_features(events: DataFrame, cutoff_ms: int, hours: int) -> DataFrame:
    """Build one feature row per item and hour, for items viewed in the previous hour.

    Only the target, ``actual_views``, uses future data.
    """
    if cutoff_ms % HOUR:
        raise ValueError("the cutoff must be the start of a UTC clock hour")
    ms_to_next_hour = HOUR - F.pmod(event_ms(), F.lit(HOUR))
    hourly_views = (
        events.filter(is_item_view())
        .filter(
            F.col("event_time") < F.timestamp_millis(F.lit(cutoff_ms + hours * HOUR))
        )
        .groupBy("item_id", (floor_to(event_ms(), HOUR) + HOUR).alias(_HOUR_START))
        .agg(
            F.count("*").alias("last_views"),
            F.count_if(ms_to_next_hour <= 20 * MINUTE).alias("last_20_minutes"),
            F.count_if(ms_to_next_hour <= 5 * MINUTE).alias("last_5_minutes"),
        )
    )
    order_spec = Window.partitionBy("item_id").orderBy(_HOUR_START)

    def rolling_agg(agg_expr: Column, start_hour: int, end_hour: int) -> Column:
        return F.zeroifnull(
            agg_expr.over(order_spec.rangeBetween(start_hour * HOUR, end_hour * HOUR))
        )

    total_views = F.sum("last_views")
    rolling_cols = {
        "two_hours_before": rolling_agg(total_views, -2, -1),
        "last_day": rolling_agg(total_views, -23, 0),
        "last_week": rolling_agg(total_views, -167, 0),
        "same_time_yesterday": rolling_agg(total_views, -24, -22),
        "active_hours": rolling_agg(F.count("*"), -23, 0),
        "actual_views": rolling_agg(total_views, 1, 1),
    }
    return materialize(
        hourly_views.withColumns(rolling_cols).filter(
            F.col(_HOUR_START) < cutoff_ms + hours * HOUR
        )
    )


def _unranked_items(hourly_features: DataFrame, n: int) -> DataFrame:
    """Return items outside the previous hour's top ``n``, with its lowest view count as ``bar``.

    ``label`` is 1 if the item is in the predicted hour's top ``n``, and 0 otherwise.
    """
    join_keys = [_HOUR_START, "item_id"]
    counts = hourly_features.select(*join_keys, "last_views")
    rankings = materialize(
        top_n(counts, [_HOUR_START], "item_id", n, score="last_views")
    )
    thresholds = rankings.groupBy(_HOUR_START).agg(F.min("last_views").alias("bar"))
    ranked_items = rankings.select(*join_keys, F.lit(True).alias("listed"))
    labels = rankings.select(*join_keys).withColumns(
        {_HOUR_START: F.col(_HOUR_START) - HOUR, "label": F.lit(1.0)}
    )
    return (
        LookupTable(ranked_items.join(labels, join_keys, "full"))
        .join(
            LookupTable(thresholds).join(hourly_features, [_HOUR_START]),
            join_keys,
            "left",
        )
        .filter(F.isnull("listed"))
        .fillna(0.0, ["label"])
    )


def _log_ratio(count: Column, baseline: Column) -> Column:
    return F.log((count + 0.5) / (baseline + 0.5))


def _fit_and_predict(
    examples: DataFrame,
    features: dict[str, Column],
    estimator: GeneralizedLinearRegression,
    cutoff_ms: int,
    output: str,
) -> DataFrame:
    """Fit on the hours before the cutoff, save the model, and add ``prediction`` to the rest."""
    feature_cols = {f"feature_{name}": column for name, column in features.items()}
    examples = examples.withColumns(feature_cols)
    # Two rows with all-zero features, labelled 0 and 1, act as a prior so even an empty history fits.
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        F.col("id").cast("double").alias("label"),
        *(F.lit(0.0).alias(name) for name in (*feature_cols, "offset")),
    )
    train_df = examples.filter(F.col(_HOUR_START) < cutoff_ms).unionByName(
        prior, allowMissingColumns=True
    )
    # Most items share the same few small counts, so deduplicate examples and weight by frequency.
    with cached(train_df.groupBy(*prior.columns).count()) as weighted_df:
        assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
        estimator.setParams(weightCol="count", tol=1e-3)
        model = Pipeline(stages=[assembler, estimator]).fit(weighted_df)
    model.write().overwrite().save(output_path(examples, output, "model"))
    return model.transform(examples.filter(F.col(_HOUR_START) >= cutoff_ms))
