"""Tests for the ML jobs: exact counts and metrics, holdout accuracy, and no data leakage."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from crestline.functions.times import HOUR
from crestline.plans.models.hourly import forecast_views, predict_chart_entries
from crestline.plans.models.queries import CUTOFF_MS
from crestline.plans.models.rhythm import cluster_day_shapes
from crestline.plans.models.taste import PRIOR_VIEWS, recommend_items
from crestline.sources.tables import read_table
from tests.samples import ORIGIN_MS
from tests.support import query_oracle, to_multiset

ITEM_HOURS_SQL = f"""
WITH hourly AS (
  SELECT hour_ms, item_id, count(*) AS views,
         row_number() OVER (PARTITION BY hour_ms ORDER BY count(*) DESC, item_id) <= 5 AS listed
  FROM item_views GROUP BY hour_ms, item_id
)
SELECT earlier.hour_ms + 3600000 AS start_ms, earlier.item_id, earlier.views,
       coalesce(later.views, 0), earlier.listed, coalesce(later.listed, false)
FROM hourly AS earlier
LEFT JOIN hourly AS later
  ON later.item_id = earlier.item_id AND later.hour_ms = earlier.hour_ms + 3600000
WHERE start_ms BETWEEN {CUTOFF_MS} AND {CUTOFF_MS + 23 * HOUR}
"""


@pytest.fixture
def events(spark, medium_tables):
    return read_table(spark, medium_tables, "behavior_events")


def test_forecast_beats_both_baselines(events, medium_tables, output):
    forecasts_df, report_df = forecast_views(events, output, cutoff_ms=CUTOFF_MS)
    assert to_multiset(forecasts_df.drop("forecast")) == to_multiset(
        row[:4] for row in query_oracle(medium_tables, ITEM_HOURS_SQL)
    )

    previous, actual, forecast = np.array([row[2:] for row in forecasts_df.collect()]).T
    errors = [
        np.abs(actual - prediction).mean() for prediction in (forecast, previous, 0)
    ]
    assert np.isfinite(forecast).all() and forecast.min() >= 0
    assert errors[0] < 0.9 * min(errors[1:])
    assert list(report_df.first()) == pytest.approx([len(actual), *errors])
    assert PipelineModel.load(f"{output}/model").stages[-1].numFeatures > 0


def test_top_n_entrants_score_higher_than_other_items(events, medium_tables, output):
    scores_df, report_df = predict_chart_entries(events, output, cutoff_ms=CUTOFF_MS)
    candidates = [
        row for row in query_oracle(medium_tables, ITEM_HOURS_SQL) if not row[4]
    ]
    assert to_multiset(scores_df.drop("score")) == to_multiset(
        (*row[:2], row[5]) for row in candidates
    )

    rows = scores_df.collect()
    assert all(0 <= row.score <= 1 for row in rows)
    negative_scores = np.array([row.score for row in rows if not row.entered])
    auc_terms = [
        (row.score > negative_scores) + 0.5 * (row.score == negative_scores)
        for row in rows
        if row.entered
    ]
    assert np.mean(auc_terms) > 0.85
    assert list(report_df.first()) == pytest.approx(
        [len(rows), len(auc_terms), np.mean(auc_terms)], abs=0.005
    )


@pytest.mark.parametrize("job", [forecast_views, predict_chart_entries])
def test_predictions_do_not_depend_on_future_events(spark, small_tables, tmp_path, job):
    events_df = read_table(spark, small_tables, "behavior_events")
    before_cutoff_df = events_df.filter(F.unix_millis("event_time") < CUTOFF_MS)
    first_hour_predictions = []
    for name, input_df in (("all", events_df), ("past", before_cutoff_df)):
        rows = job(
            input_df, str(tmp_path / name), cutoff_ms=CUTOFF_MS
        ).predictions.collect()
        first_hour_predictions.append(
            {row.item_id: row[-1] for row in rows if row.hour_start_ms == CUTOFF_MS}
        )
    assert first_hour_predictions[0] and first_hour_predictions[0] == pytest.approx(
        first_hour_predictions[1]
    )


def load_view_history(data_dir, cutoff_ms):
    """Return pre-cutoff views per item, items per user, and each item's most frequent category."""
    history_sql = f"FROM item_views WHERE ms < {cutoff_ms}"
    view_counts = dict(
        query_oracle(data_dir, f"SELECT item_id, count(*) {history_sql} GROUP BY ALL")
    )
    items_by_user = defaultdict(list)
    for user, item in query_oracle(
        data_dir, f"SELECT user_id, item_id {history_sql} AND user_id NOT NULL"
    ):
        items_by_user[user].append(item)
    category_counts_sql = f"SELECT count(*), category_id, item_id {history_sql} AND category_id NOT NULL GROUP BY ALL"
    return (
        view_counts,
        items_by_user,
        {
            item: category
            for _, category, item in sorted(query_oracle(data_dir, category_counts_sql))
        },
    )


def group_recommendations_by_user(recommendations_df):
    rows_by_user = defaultdict(list)
    for row in sorted(recommendations_df.collect()):
        rows_by_user[row.user_id].append(row)
        assert row.row_num == len(rows_by_user[row.user_id])
    return rows_by_user


def test_recommendations_beat_popularity_baseline(events, medium_tables, output):
    recommendations_df, report_df = recommend_items(events, output, cutoff_ms=CUTOFF_MS)
    view_counts, items_by_user, _ = load_view_history(medium_tables, CUTOFF_MS)
    holdout_sql = f"SELECT user_id, item_id FROM item_views WHERE ms >= {CUTOFF_MS}"
    holdout_views = set(query_oracle(medium_tables, holdout_sql))
    popularity_ranking = sorted(
        view_counts, key=lambda item: (-view_counts[item], item)
    )

    recommendations_by_user = group_recommendations_by_user(recommendations_df)
    hits = 0
    baseline_hits = 0
    assert recommendations_by_user.keys() == items_by_user.keys()
    for user, rows in recommendations_by_user.items():
        viewed, recommended = set(items_by_user[user]), {row.item_id for row in rows}
        assert (
            len(recommended) == 5
            and recommended <= view_counts.keys()
            and not recommended & viewed
        )
        baseline = [
            item for item in popularity_ranking[: len(viewed) + 5] if item not in viewed
        ][:5]
        hits += any((user, item) in holdout_views for item in recommended)
        baseline_hits += any((user, item) in holdout_views for item in baseline)
    assert hits > 2 * baseline_hits
    assert tuple(report_df.first()) == (
        len(recommendations_by_user),
        hits,
        baseline_hits,
    )


def test_recommendations_match_brute_force_scoring(
    spark, awkward_tables, as_if_large, output
):
    events_df = read_table(spark, awkward_tables, "behavior_events")
    recommendations_by_user = group_recommendations_by_user(
        recommend_items(events_df, output, cutoff_ms=ORIGIN_MS).predictions
    )
    view_counts, items_by_user, category_by_item = load_view_history(
        awkward_tables, ORIGIN_MS
    )

    def compute_score(user, item):
        category_items = {
            other
            for other in category_by_item
            if category_by_item[other] == category_by_item.get(item)
        }
        user_share = sum(
            other in category_items for other in items_by_user[user]
        ) / max(sum(map(view_counts.get, category_items)), 1)
        prior = PRIOR_VIEWS / sum(view_counts.values())
        return (
            view_counts[item]
            * (user_share + prior)
            / (len(items_by_user[user]) + PRIOR_VIEWS)
        )

    for user, viewed in items_by_user.items():
        top_scores = sorted(
            (compute_score(user, item) for item in view_counts if item not in viewed),
            reverse=True,
        )[:5]
        assert [row.score for row in recommendations_by_user[user]] == pytest.approx(
            top_scores
        )
        assert [
            compute_score(user, row.item_id) for row in recommendations_by_user[user]
        ] == pytest.approx(top_scores)


def test_daily_profile_clusters_are_compact_and_converged(
    spark, events, medium_tables, output
):
    hourly_counts = defaultdict(lambda: np.zeros(24))
    for item, time_of_day_ms in query_oracle(
        medium_tables, "SELECT item_id, ms - day_ms FROM item_views"
    ):
        hourly_counts[item][time_of_day_ms // HOUR] += 1
    rows = cluster_day_shapes(events, output).collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        (item, int(counts.sum()), counts.argmax())
        for item, counts in hourly_counts.items()
        if counts.sum() >= 20
    )

    profiles = np.array([hourly_counts[row.item_id] / row.views for row in rows])
    labels = np.array([row.cluster for row in rows])
    centroids = np.array(
        [profiles[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    squared_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((profiles - centroids[labels]) ** 2).sum() <= 0.8 * profiles.var(
        axis=0
    ).sum() * len(rows)
    saved_centroids = (
        spark.read.parquet(f"{output}/centres").orderBy("cluster").collect()
    )
    assert np.allclose([row.profile for row in saved_centroids], centroids)


def test_clustering_fewer_items_than_clusters(spark, awkward_tables, output):
    events_df = read_table(spark, awkward_tables, "behavior_events")
    rows = cluster_day_shapes(events_df, output, min_views=100).collect()
    assert [(row.item_id, row.cluster) for row in rows] == [(7, 0)]
