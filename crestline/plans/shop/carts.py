"""Streaming alerts for abandoned carts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crestline.functions.predicates import BUY, CART, is_item_action, all_not_null
from crestline.functions.times import HOUR, event_ms, floor_to
from crestline.sources.folders import claim_output_folder
from crestline.streaming.clock import LATEST, WATERMARK
from crestline.streaming.deliveries import StagedDeliveries, build_delivery_job
from crestline.streaming.job import StreamJob
from crestline.streaming.sinks import BatchTable

_USER_ITEM_KEYS = ("user_id", "item_id")


def stream_abandoned_carts(
    events: DataFrame, output: str, *, wait_ms: int = HOUR
) -> StreamJob:
    """Append one row to ``alerts`` for each cart event with no matching purchase by its deadline.

    The deadline is ``wait_ms`` after the cart event, which is evaluated at the first delivery whose
    maximum event time reaches it. Purchases delivered later do not retract alerts, and cart events
    arriving past their deadline are dropped. State holds the last ``wait_ms`` of cart and purchase
    events.
    """
    folder = claim_output_folder(
        events.sparkSession, output, "abandoned carts", wait_ms=wait_ms
    )
    alerts = BatchTable(
        folder / "alerts",
        "user_id bigint, item_id bigint, cart_time_ms bigint, decided_after int",
    )
    deadline = F.col("time_ms") + wait_ms
    is_cart = F.col("behavior") == CART

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        is_relevant = is_item_action(CART, BUY) & all_not_null("user_id")
        action = F.when(
            is_relevant,
            F.struct(*_USER_ITEM_KEYS, "behavior", event_ms().alias("time_ms")),
        )
        grouped = batch.groupBy("delivery", action.alias("action"))
        return grouped.agg(F.max(event_ms()).alias(LATEST))

    def process_deliveries(deliveries: StagedDeliveries) -> None:
        clock = deliveries.clock
        new_actions = deliveries.rows.filter(all_not_null("action")).select(
            "delivery", "action.*"
        )
        # A purchase past its own deadline can only match carts already evaluated or dropped.
        is_on_time = F.isnull(WATERMARK) | (deadline > F.col(WATERMARK))
        actions = (
            deliveries.with_carried(
                clock.on_arrival(new_actions).filter(is_on_time).drop(WATERMARK)
            )
            .groupBy(*_USER_ITEM_KEYS, "behavior", "time_ms")
            .agg(F.min("delivery").alias("delivery"))
        )
        expired = _with_first_purchase(actions, wait_ms).filter(
            is_cart & (deadline <= clock.now())
        )
        finalized = clock.with_first_to_reach(expired, deadline, "decided_after")
        abandoned = finalized.filter("bought_in IS NULL OR bought_in > decided_after")
        alerts.append(
            abandoned.withColumnRenamed("time_ms", "cart_time_ms"), deliveries.number
        )
        deliveries.carry_over(actions.filter(deadline > clock.now()))

    return build_delivery_job(
        events, folder, aggregate_batch, process_deliveries, alerts.read, delay_ms=0
    )


def _with_first_purchase(actions: DataFrame, wait_ms: int) -> DataFrame:
    """Add ``bought_in``: the first delivery with a purchase within ``wait_ms`` after each action.

    With time bucketed by ``wait_ms``, that interval spans the rest of one bucket and the start of
    the next. Two running minima cover these parts, so the cost per user scales with the sum of
    their cart and purchase counts rather than the product.
    """
    time_ms = F.col("time_ms")
    is_cart = F.col("behavior") == CART
    bucket = floor_to(time_ms, wait_ms)
    offset_ms = F.when(is_cart, wait_ms).otherwise(0)
    segments = F.stack(
        F.lit(2),
        *(F.lit("rest"), bucket, -time_ms),
        *(
            F.lit("start"),
            bucket + offset_ms,
            time_ms + offset_ms - is_cart.cast("int"),
        ),
    )
    running_window = Window.partitionBy(*_USER_ITEM_KEYS, "side", "slot").orderBy(
        "place"
    )
    return (
        actions.select("*", segments.alias("side", "slot", "place"))
        .withColumn(
            "bought_in", F.min(F.when(~is_cart, F.col("delivery"))).over(running_window)
        )
        .groupBy(*actions.columns)
        .agg(F.min("bought_in").alias("bought_in"))
    )
