"""Predicates that identify view events. All string comparisons are exact."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from crestline.functions.urls import ASSET_ENDINGS, is_asset

# Item action types, as encoded in the behavior feed.
VIEW = "pv"
CART = "cart"
FAVORITE = "fav"
BUY = "buy"
BEHAVIORS = (VIEW, CART, FAVORITE, BUY)


def all_not_null(*columns: str) -> Column:
    """Match rows in which all the given columns are non-null."""
    return reduce(operator.and_, (F.col(name).isNotNull() for name in columns))


def is_item_action(*behaviors: str) -> Column:
    """Match events with one of the given behaviors and non-null ``item_id`` and ``event_time``."""
    return F.col("behavior").isin(*behaviors) & all_not_null("item_id", "event_time")


def is_item_view() -> Column:
    """Match view events with non-null ``item_id`` and ``event_time``."""
    return is_item_action(VIEW)


def is_get_request() -> Column:
    """Match GET requests with non-null ``url`` and ``event_time``."""
    return (F.col("method") == "GET") & all_not_null("url", "event_time")


def is_page_view(asset_suffixes: Sequence[str] = ASSET_ENDINGS) -> Column:
    """Match GET requests for pages, excluding assets such as stylesheets, scripts and images."""
    return is_get_request() & ~is_asset(F.col("url"), asset_suffixes)
