"""Tokenize conversations into token ids and loss masks for fine-tuning, and audit the output."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from crestline.llm.chat_template import ChatTemplate, Segment
from crestline.llm.documents import valid_utf8_text
from crestline.llm.steps import prepare_join_side, broadcast_model

_FORMATTED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "piece": pa.int32(),
        "token_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
        "text": pa.string(),
    }
)
_AUDIT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_tokens": pa.int64(),
        "loss_tokens": pa.int64(),
    }
)
_LAST_PART = 2**63 - 1
_TOKENS_PER_BATCH = 1 << 19


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate,
    part_turns: int = 4096,
    piece_tokens: int = 1 << 20,
) -> DataFrame:
    """Apply the chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    A typical conversation becomes one row of ``token_ids``, ``loss_mask`` and the rendered
    ``text``, with ``part`` and ``piece`` set to 0. Conversations with more than ``part_turns``
    turns are split into parts that are formatted in parallel. Within a part, a new piece starts
    once the current one reaches ``piece_tokens`` tokens. Splits occur only at turn boundaries, and
    concatenating the rows in part and piece order reconstructs the conversation.

    Null roles and texts are treated as empty, and long texts are not truncated. Null turn numbers
    sort last, with ties broken by role, then text. Duplicate rows are kept as separate turns. All
    rows with a null ``conv_id`` form one conversation. Other columns are ignored, and empty input
    produces empty output.
    """
    template_bc = broadcast_model(turns_df.sparkSession, template)

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in _iter_rows(batch))
        return _to_record_batches(
            _format_turns(rows, template_bc.value, piece_tokens), _FORMATTED_SCHEMA
        )

    clean_df = turns_df.select(
        F.col("conv_id").cast("bigint"),
        F.col("turn").cast("bigint"),
        valid_utf8_text("role").alias("role"),
        valid_utf8_text().alias("text"),
    )
    turn_counts_df = clean_df.groupBy(F.col("conv_id").alias("long_id")).count()
    long_chats_df = prepare_join_side(turn_counts_df.where(F.col("count") > part_turns))
    part_id = F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(_LAST_PART))
    return (
        clean_df.join(
            long_chats_df, F.col("conv_id").eqNullSafe(F.col("long_id")), "left"
        )
        .select(
            *clean_df.columns,
            F.when(F.isnull("count"), 0).otherwise(part_id).alias("part"),
        )
        .repartition("conv_id", "part")
        .sortWithinPartitions(
            "conv_id", "part", F.asc_nulls_last("turn"), "role", "text"
        )
        .mapInArrow(format_partition, from_arrow_schema(_FORMATTED_SCHEMA))
    )


def audit_chats(formatted_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return one summary row per conversation, decoded from only its token ids and loss mask.

    ``turns_sha256`` hashes the role and text of every turn, each followed by a line feed.
    ``loss_sha256`` and ``loss_chars`` cover the unescaped text selected by the loss mask. Long
    conversations are hashed incrementally, one piece at a time.
    """
    template_bc = broadcast_model(formatted_df.sparkSession, template)

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (
            (conv_id.as_py(), np.asarray(token_ids.values), np.asarray(mask.values))
            for batch in batches
            for conv_id, token_ids, mask in zip(*batch.columns)
        )
        conversations = groupby(pieces, itemgetter(0))
        return _to_record_batches(
            (
                _summarize_conversation(*group, template_bc.value)
                for group in conversations
            ),
            _AUDIT_SCHEMA,
        )

    return (
        formatted_df.repartition("conv_id")
        .sortWithinPartitions("conv_id", "part", "piece")
        .select("conv_id", "token_ids", "loss_mask")
        .mapInArrow(audit_partition, from_arrow_schema(_AUDIT_SCHEMA))
    )


def _iter_rows(batch: pa.RecordBatch) -> Iterator[dict]:
    for start in range(0, len(batch), 256):
        yield from batch.slice(start, 256).to_pylist()


def _to_record_batches(
    rows: Iterable[tuple[tuple, int]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Convert ``(row, token_count)`` pairs into record batches sized by token count."""
    for batch_rows in _batch_by_size(rows, _TOKENS_PER_BATCH):
        yield pa.record_batch(
            [list(column) for column in zip(*batch_rows)], schema=schema
        )


def _batch_by_size(items: Iterable[tuple], target_size: int) -> Iterator[list]:
    """Batch items from ``(item, size)`` pairs, flushing once a batch reaches ``target_size``."""
    batch, batch_size = [], 0
    for item, size in items:
        batch.append(item)
        batch_size += size
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def _format_turns(
    rows: Iterable[dict], template: ChatTemplate, piece_tokens: int
) -> Iterator[tuple[tuple, int]]:
    def encode_turn(row: dict) -> tuple[list[Segment], int]:
        segments = template.segments(row["role"], row["text"])
        return segments, sum(len(segment.token_ids) for segment in segments)

    for part_key, turns in groupby(rows, itemgetter("conv_id", "part")):
        for piece, batch in enumerate(
            _batch_by_size(map(encode_turn, turns), piece_tokens)
        ):
            token_ids, mask = template.splice(
                [segment for turn in batch for segment in turn]
            )
            yield (*part_key, piece, token_ids, mask, template.render(token_ids)), len(
                token_ids
            )


def _summarize_conversation(
    conv_id: int | None, pieces: Iterable[tuple], template: ChatTemplate
) -> tuple[tuple, int]:
    turns_digest = hashlib.sha256()
    loss_digest = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = n_tokens = loss_tokens = 0
    for _, token_ids, mask in pieces:
        for role, text in template.turns(token_ids):
            turns_digest.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for text in template.learned_texts(token_ids, mask):
            loss_digest.update(text.encode())
            loss_chars += len(text)
        formatted_chars += len(template.render(token_ids))
        n_tokens += len(token_ids)
        loss_tokens += int(mask.sum())
    digest_fields = turns_digest.hexdigest(), loss_chars, loss_digest.hexdigest()
    return (
        conv_id,
        n_turns,
        *digest_fields,
        formatted_chars,
        n_tokens,
        loss_tokens,
    ), n_tokens
