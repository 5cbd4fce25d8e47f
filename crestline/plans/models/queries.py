"""Run the ML jobs with default settings on a data directory's ``behavior_events`` table.

Models, predictions and reports are written to a new scratch directory.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from crestline.functions.times import SECOND
from crestline.plans.models import hourly, rhythm, taste
from crestline.plans.models.outcome import ModelResult
from crestline.sources.scratch import new_scratch_path
from crestline.sources.tables import read_table

# Train/test split: models train on events before this time and are evaluated on the rest.
CUTOFF_MS = int(datetime(2024, 3, 6, tzinfo=timezone.utc).timestamp()) * SECOND


def _backtest(
    job: Callable[..., ModelResult], spark: SparkSession, data_dir: str
) -> DataFrame:
    events = read_table(spark, data_dir, "behavior_events")
    return job(events, new_scratch_path(spark), cutoff_ms=CUTOFF_MS).predictions


def item_views_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual views per active item for the 24 hours from the cutoff."""
    return _backtest(hourly.forecast_views, spark, data_dir)


def top_list_entry_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unranked item's probability of entering the next hour's top five, with labels."""
    return _backtest(hourly.predict_chart_entries, spark, data_dir)


def personal_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unseen items per user as a personalized alternative to the global ranking."""
    return _backtest(taste.recommend_items, spark, data_dir)


def item_day_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group items into four clusters by hourly view profile, to separate seasonality from trend."""
    events = read_table(spark, data_dir, "behavior_events")
    return rhythm.cluster_day_shapes(events, new_scratch_path(spark))
