"""Mix sources to target weights, interleaved so the weights hold over any range of the output.

Each source's documents are shuffled, concatenated and split into blocks with a fixed word count.
Output slots are assigned to sources using the van der Corput sequence, which is more uniform than
random sampling. Each source's blocks then fill its slots in order. Planning uses only document
sizes; the text is shuffled just once, in the final join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crestline.llm.documents import doc_key, unused_column_name, text_or_empty
from crestline.llm.groups import salt_bits, with_exclusive_prefix_sum
from crestline.llm.steps import checkpoint_rows
from crestline.operators.joins import LookupTable

_SPACE = r"\x20\x09-\x0D"
_CELL_BITS = 12


@dataclass(frozen=True, eq=False)
class MixPlan:
    """The sampling and ordering plan for a data mix.

    ``rows`` has one row per input row, identified by ``serial``. ``pieces`` has one row per
    document segment in a block: ``words`` words of row ``serial``, starting at ``first_word``,
    go to offset ``place`` of ``slot`` during the source's ``epoch``. All indices are zero-based.
    Slots are read in ascending order, and slot numbers are not contiguous.
    """

    docs: DataFrame
    rows: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's size, its source's size and target, and its words ``taken``."""
        row_usage = self.pieces.groupBy("serial").agg(
            F.sum("words").alias("taken"), F.min("slot").alias("first_slot")
        )
        return self.rows.join(row_usage.hint("merge"), "serial", "left").select(
            "doc_key.doc_id",
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
            _source_from_key(F.col("origin")).alias("source"),
            "first_slot",
        )

    def documents(self) -> DataFrame:
        """Return each input row once per ``epoch`` in which it is sampled.

        ``taken`` is the sampled word count, ``slot`` is the first slot, and ``pieces`` locates all
        segments. The document at which a source reaches its target has its ``text`` truncated.
        """
        join_key = unused_column_name(self.docs)
        segment = F.struct("slot", "place", "first_word", "words")
        samples = self.pieces.groupBy("doc_key", "serial", "size", "epoch").agg(
            F.min("slot").alias("slot"),
            F.sum("words").alias("taken"),
            F.sort_array(F.collect_list(segment)).alias("pieces"),
        )
        texts = self.docs.withColumn(join_key, doc_key("source")).dropDuplicates(
            [join_key]
        )
        packed = samples.select(
            F.col("doc_key").alias(join_key),
            F.struct("*").alias(unused_column_name(texts)),
        )
        sample = F.col(packed.columns[1])
        is_complete = sample["taken"] == sample["size"]
        new_cols = {
            field: sample[field] for field in ("epoch", "slot", "taken", "pieces")
        }
        new_cols["text"] = F.when(is_complete, F.col("text")).otherwise(
            _first_words(sample["taken"])
        )
        return (
            texts.join(packed.hint("merge"), join_key)
            .withColumns(new_cols)
            .drop(*packed.columns)
        )


def cycled_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to sources sorted by code point, nulls last."""
    cycle_index = (F.row_number().over(Window.orderBy("origin")) - 1) % len(cycle)
    weight = F.array(*(F.lit(float(value)) for value in cycle))[cycle_index]
    sources = docs.select(_source_key().alias("origin")).distinct()
    return sources.select(
        _source_from_key(F.col("origin")).alias("source"), weight.alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: float = 1.0,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix with a budget of ``share`` times the total word count of ``docs``.

    ``weights`` has a ``weight`` per ``source``. Each source is capped at ``max_epochs`` times its
    size, and any shortfall is redistributed to the others by weight. Each source contributes its
    target, rounded to a whole word. Words are delimited by ASCII whitespace. The result is
    deterministic for a given input and seed, regardless of partitioning.

    Null is treated as a regular source. Sources without a positive weight are not sampled, and
    duplicate weight entries are summed. Null and empty texts have no words and are never sampled;
    long texts span multiple blocks. Duplicate rows count separately. Empty input yields an empty
    mix.
    """
    if share < 0 or max_epochs <= 0 or block_words < 1:
        raise ValueError(
            "share must not be negative; max_epochs and block_words must be positive"
        )
    sizes = checkpoint_rows(
        docs.select(
            doc_key("source").alias("doc_key"),
            F.monotonically_increasing_id().alias("serial"),
            _source_key().alias("origin"),
            F.regexp_count(text_or_empty(), F.lit(f"[^{_SPACE}]+"))
            .cast("bigint")
            .alias("size"),
        )
    )
    sources = LookupTable(_compute_source_targets(sizes, weights, share, max_epochs))
    rows = sources.join(sizes, ["origin"])
    slots = _schedule_slots(sources.table, block_words).hint("merge")
    segments = _split_into_blocks(rows, block_words, seed).join(
        slots, ["origin", "block"]
    )
    return MixPlan(docs, rows, segments)


def _source_key() -> Column:
    """Encode ``source`` as a non-null join key that sorts null sources last."""
    return F.coalesce(F.concat(F.lit("+"), F.col("source").cast("string")), F.lit("-"))


def _source_from_key(key: Column) -> Column:
    return F.when(key != "-", F.substr(key, F.lit(2)))


def _first_words(count: Column) -> Column:
    words = F.split(text_or_empty(), f"(?<=[^{_SPACE}])(?=[{_SPACE}])")
    return F.array_join(F.slice(words, 1, count.cast("int")), "")


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Compute each source's size, ``target`` and ``quota`` (the target rounded to whole words).

    Uses water-filling: a target is the source's weight times a common level, up to its cap. With
    sources in saturation order, each row gives a candidate level by assuming that earlier sources
    are capped and the rest split the remaining budget. The maximum candidate is the true level.
    """
    source_weights = weights.groupBy(_source_key().alias("origin")).agg(
        F.sum("weight").alias("listed")
    )
    weight = F.greatest(F.col("listed").cast("double"), F.lit(0.0))
    cap = F.when(weight > 0, max_epochs * F.col("source_size")).otherwise(0.0)
    saturation_order = Window.orderBy(F.try_divide(cap, weight), "origin")
    all_rows = saturation_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prior_rows = saturation_order.rowsBetween(Window.unboundedPreceding, -1)

    def remaining(total: Column, used: Column) -> Column:
        return F.sum(total).over(all_rows) - F.coalesce(
            F.sum(used).over(prior_rows), F.lit(0.0)
        )

    level = F.try_divide(
        remaining(share * F.col("source_size"), cap), remaining(weight, weight)
    )
    target = F.least(
        cap, F.coalesce(F.max("guess").over(all_rows), F.lit(0.0)) * weight
    )
    quota = F.least(F.round(target).cast("bigint"), F.floor(cap))
    return (
        sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "origin", "left")
        .withColumn("guess", level)
        .select("origin", "source_size", target.alias("target"), quota.alias("quota"))
    )


def _schedule_slots(sources: DataFrame, block_words: int) -> DataFrame:
    """Assign each ``slot`` a source and a ``block``, its rank among that source's slots.

    The first ``2 ** bits`` van der Corput points (bit-reversed slot numbers) are a permutation of
    ``range(2 ** bits)``. Mapping them to ranges of cumulative block counts therefore gives each
    source exactly the number of slots it needs. Slots that map past the last range are unused.
    """
    num_blocks = F.ceil(F.col("quota") / block_words)
    end = F.col("end")
    point = F.col("point")
    total_blocks = sources.agg(F.sum(num_blocks)).first()[0] or 0
    bits = max(1, (total_blocks - 1).bit_length())
    cumulative = Window.orderBy("origin").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranges = sources.filter(num_blocks > 0).withColumn(
        "end", F.sum(num_blocks).over(cumulative)
    )
    bins = F.sequence(
        F.shiftright(end - num_blocks, _CELL_BITS), F.shiftright(end - 1, _CELL_BITS)
    )
    reversed_bits = F.conv(F.reverse(F.lpad(F.bin("id"), bits, "0")), 2, 10).cast(
        "bigint"
    )
    slots = (
        sources.sparkSession.range(1 << bits)
        .select(F.col("id").alias("slot"), reversed_bits.alias("point"))
        .withColumn("cell", F.shiftright(point, _CELL_BITS))
        .join(ranges.withColumn("cell", F.explode(bins)), "cell")
        .filter((point >= end - num_blocks) & (point < end))
        .select("origin", "slot")
    )
    range_bucket = F.shiftright("slot", max(0, bits - salt_bits(slots)))
    return with_exclusive_prefix_sum(
        slots, "origin", range_bucket, ["slot"], F.lit(1), "block"
    )


def _split_into_blocks(rows: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Reshuffle each source for every epoch and split it into blocks, up to its quota."""
    size = F.col("size")
    block = F.col("block")
    start = F.col("start")
    num_epochs = F.ceil(F.col("quota") / F.col("source_size"))
    samples = (
        rows.filter((size > 0) & (F.col("quota") > 0))
        .withColumn(
            "epoch", F.explode(F.sequence(F.lit(0).cast("bigint"), num_epochs - 1))
        )
        .withColumn("draw", F.xxhash64(F.lit(seed), "epoch", "doc_key"))
        .drop("source_size", "target")
    )
    bits = salt_bits(rows)
    range_bucket = F.shiftleft("epoch", bits) + F.shiftright("draw", 64 - bits)
    with_offsets = with_exclusive_prefix_sum(
        samples, "origin", range_bucket, ["draw", "doc_key", "serial"], size, "start"
    )

    end = F.least(start + size, "quota")
    blocks = F.sequence(F.floor(start / block_words), F.floor((end - 1) / block_words))
    segment_start = F.greatest(start, block * block_words)
    segment_end = F.least(end, (block + 1) * block_words)
    return (
        with_offsets.filter(start < end)
        .withColumn("block", F.explode(blocks))
        .select(
            "origin",
            "block",
            "doc_key",
            "serial",
            "size",
            "epoch",
            (segment_start - block * block_words).alias("place"),
            (segment_start - start).alias("first_word"),
            (segment_end - segment_start).alias("words"),
        )
    )
