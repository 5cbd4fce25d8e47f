"""A queryable watermark that advances per delivery instead of per micro-batch.

Spark drops late rows without identifying them, and its watermark depends on micro-batch
boundaries. Here lateness is determined by the maximum event time of all earlier deliveries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crestline.operators.joins import LookupTable

# Columns for the maximum event time aggregated into a row, and the watermark at its arrival.
LATEST = "latest_ms"
WATERMARK = "watermark_ms"


class DeliveryWatermarks:
    """Watermarks for complete deliveries, computed from ``delivery`` and ``latest_ms`` columns.

    ``initial`` is the watermark before the first delivery and ``final`` the one after the last.
    Each is None until an event time has been observed.
    """

    def __init__(self, rows: DataFrame, initial: int | None, delay_ms: int) -> None:
        # This unpartitioned window sorts only one row per delivery.
        preceding = Window.orderBy("delivery").rowsBetween(
            Window.unboundedPreceding, -1
        )
        watermark = F.greatest(
            F.max("own").over(preceding), F.lit(initial).cast("bigint")
        )
        self._marks = LookupTable(
            rows.groupBy("delivery")
            .agg((F.max(LATEST) - delay_ms).alias("own"))
            .select(
                "delivery",
                watermark.alias(WATERMARK),
                F.greatest(watermark, "own").alias("left"),
            )
        )
        self.initial = initial
        self.final = self._marks.table.agg(
            F.greatest(F.max("left"), F.lit(initial))
        ).first()[0]

    def now(self) -> Column:
        """Return the watermark after all deliveries as a literal column."""
        return F.lit(self.final).cast("bigint")

    def on_arrival(self, rows: DataFrame) -> DataFrame:
        """Add ``watermark_ms``, the watermark in effect when each row's delivery arrived."""
        return self._marks.join(rows, ["delivery"]).drop("left")

    def with_first_to_reach(
        self, rows: DataFrame, time_ms: Column, output_col: str
    ) -> DataFrame:
        """Add the ID of the first delivery whose watermark reaches ``time_ms``, or null if none."""
        sorted_watermarks = F.sort_array(F.collect_list(F.struct("delivery", "left")))
        matches = F.filter(output_col, lambda entry: entry["left"] >= time_ms)
        df = rows.withColumn(
            output_col, self._marks.table.agg(sorted_watermarks).scalar()
        )
        return df.withColumn(output_col, F.get(matches, 0)["delivery"])
