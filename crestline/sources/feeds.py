"""Parsing and validation rules that turn lines from the two raw feeds into typed events."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crestline.functions import fields

# UTC offset assumed for web server logs, regardless of the offset in each line.
SERVER_UTC_OFFSET = "+0800"


class Feed(ABC):
    """Base class for feeds with delimited, unquoted fields. Extra trailing fields are ignored."""

    name: ClassVar[str]
    separator: ClassVar[str]
    field_count: ClassVar[int]

    @abstractmethod
    def _values(self, raw_fields: list[Column]) -> dict[str, Column]:
        """Return the typed event columns, with null for fields that cannot be parsed."""

    @abstractmethod
    def _faults(self) -> dict[str, Column]:
        """Map each rejection reason to its condition on the typed columns, in priority order."""

    def events(self, lines: DataFrame, strict: bool = False) -> DataFrame:
        """Parse valid lines into typed events, keeping ``line_id`` and ``delivery``.

        Invalid lines are skipped, or fail the job if ``strict``. Supports batch and streaming input.
        """
        validated = self._checked(lines)
        event = F.struct(*validated.columns[validated.columns.index("reason") + 1 :])
        error_message = F.format_string(
            f"bad {self.name} line (%s): %s", "reason", "line"
        )
        event_array = F.when(F.col("reason").isNull(), F.array(event))
        if strict:
            event_array = event_array.otherwise(F.raise_error(error_message))
        # Unlike a filter, a generator is not inlined into or reordered with downstream predicates,
        # so each line is parsed once and no other filter can mask an invalid line.
        return validated.select("line_id", "delivery", F.inline(event_array))

    def verdicts(self, lines: DataFrame) -> DataFrame:
        """Return every line with its first validation failure as ``reason``, or null if valid."""
        reason = F.explode(F.array("reason")).alias("reason")
        source_columns = [name for name in ("line", "file") if name in lines.columns]
        return self._checked(lines).select(
            F.lit(self.name).alias("feed"),
            "line_id",
            "delivery",
            reason,
            *source_columns,
        )

    def bad_lines(self, lines: DataFrame) -> DataFrame:
        """Return the invalid lines unchanged, with their rejection reason."""
        return self.verdicts(lines).filter(F.col("reason").isNotNull())

    def _checked(self, lines: DataFrame) -> DataFrame:
        field_array = F.split("line", self.separator, self.field_count + 1)
        typed_columns = self._values(
            [F.get("fields", index) for index in range(self.field_count)]
        )
        rejection_rules = {
            "too_few_fields": F.size("fields") < self.field_count,
            **self._faults(),
        }
        reason = F.coalesce(
            *(F.when(condition, name) for name, condition in rejection_rules.items())
        )
        return (
            lines.withColumn("fields", field_array)
            .withColumns(typed_columns)
            .select(
                *lines.drop("reason", *typed_columns).columns,
                reason.alias("reason"),
                *typed_columns,
            )
        )


@dataclass(frozen=True)
class BehaviorFeed(Feed):
    """Shop events: ``user_id,item_id,category_id,behavior,epoch_seconds``."""

    name = "behavior"
    separator = ","
    field_count = 5

    def _values(self, raw_fields: list[Column]) -> dict[str, Column]:
        return {
            "user_id": fields.parse_integer(raw_fields[0]),
            "item_id": fields.parse_integer(raw_fields[1]),
            "category_id": fields.parse_integer(raw_fields[2], "int"),
            "behavior": raw_fields[3],
            "event_time": fields.parse_epoch_seconds(raw_fields[4]),
        }

    def _faults(self) -> dict[str, Column]:
        return {
            "bad_user": F.isnull("user_id"),
            "bad_item": F.isnull("item_id"),
            "bad_category": F.isnull("category_id"),
            "bad_time": F.isnull("event_time"),
        }


@dataclass(frozen=True)
class AccessFeed(Feed):
    """Web requests: ``ip user login dd/MM/yyyy:HH:mm:ss offset method url``.

    Timestamps are parsed using ``utc_offset``. If ``trust_line_offset`` is set, a line's own
    offset takes precedence when it is well formed.
    """

    utc_offset: str = SERVER_UTC_OFFSET
    trust_line_offset: bool = False

    name = "access"
    separator = " "
    field_count = 7

    def __post_init__(self) -> None:
        fields.checked_utc_offset(self.utc_offset)

    def _values(self, raw_fields: list[Column]) -> dict[str, Column]:
        offset_ms = fields.parse_utc_offset_ms(F.lit(self.utc_offset))
        if self.trust_line_offset:
            offset_ms = F.coalesce(fields.parse_utc_offset_ms(raw_fields[4]), offset_ms)
        return {
            "ip": raw_fields[0],
            "user_id": raw_fields[1],
            "event_time": fields.parse_log_time(raw_fields[3], offset_ms),
            "method": raw_fields[5],
            "url": raw_fields[6],
        }

    def _faults(self) -> dict[str, Column]:
        return {"bad_time": F.isnull("event_time"), "empty_url": F.col("url") == ""}
