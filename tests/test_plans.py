"""Tests for physical plan properties that matter on a large cluster."""

import re

import pytest

from crestline.operators.windows import window_counts
from crestline.plans.catalog import JOBS
from crestline.plans.presets import PAGE_WINDOW
from crestline.plans.shop.charts import estimate_top_items, rank_items
from crestline.plans.site.raw import rank_logged_pages
from crestline.sources.tables import SHOP_EVENT_SCHEMA, read_table
from tests.support import get_physical_plan

RANKING_JOBS = [
    "top-items",
    "top-items-per-category",
    "top-items-per-behavior",
    "top-items-by-viewers",
    "top-items-decayed",
    "top-categories",
    "rising-items",
    "item-spells",
    "shop-traffic",
    "conversion",
    "top-pages",
    "top-pages-normalized",
    "top-pages-per-section",
    "top-addresses",
    "page-spells",
]


@pytest.mark.parametrize("name", RANKING_JOBS)
def test_rankings_stay_in_jvm_and_apply_limit_before_shuffle(
    spark, small_tables, as_if_large, name
):
    table_name = (
        "behavior_events" if JOBS[name].schema == SHOP_EVENT_SCHEMA else "access_events"
    )
    plan = get_physical_plan(
        JOBS[name].run(read_table(spark, small_tables, table_name))
    )
    assert re.search(r"WindowGroupLimit .*Partial", plan)
    assert not re.search("Python|SinglePartition|Cartesian|NestedLoop", plan)


def test_item_ranking_uses_column_pruning_and_predicate_pushdown(spark, small_tables):
    plan = get_physical_plan(
        rank_items(read_table(spark, small_tables, "behavior_events"))
    )
    assert (
        "ReadSchema: struct<item_id:bigint,behavior:string,event_time:timestamp>"
        in plan
    )
    assert "EqualTo(behavior,pv)" in plan


def test_windows_are_expanded_after_the_last_shuffle(spark, small_tables):
    requests_df = read_table(spark, small_tables, "access_events")
    plan = get_physical_plan(window_counts(requests_df, ["url"], PAGE_WINDOW))
    assert plan.index("explode(sequence(first_end_ms") < plan.index("Exchange")
    assert plan.rindex("Exchange") < plan.index("partial_count")
    assert plan.count("Exchange") == 2


def test_lines_are_split_once(spark, small_tables):
    plan = get_physical_plan(
        rank_logged_pages(read_table(spark, small_tables, "access_lines"))
    )
    assert len(re.findall(r"split\w*\(line", plan, re.IGNORECASE)) == 1


def test_approximate_ranking_does_not_shuffle_by_item(spark, small_tables):
    plan = get_physical_plan(
        estimate_top_items(read_table(spark, small_tables, "behavior_events"))
    )
    assert not re.search(r"Exchange .*item_id", plan)
