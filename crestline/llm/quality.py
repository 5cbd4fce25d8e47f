"""Document quality classification with a byte-level convolutional network."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crestline.llm.batches import map_texts
from crestline.llm.convnet import CHUNK_BYTES, ByteNet, chunk_texts, fit
from crestline.llm.documents import valid_utf8_text
from crestline.llm.steps import checkpoint_rows


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 6000,
    max_bytes: int = 64 << 20,
    steps: int = 400,
    seed: int = 0,
) -> ByteNet:
    """Train a binary ``quality`` classifier (0 or 1) on a bounded sample of labeled documents.

    Up to ``max_examples`` documents are sampled in id hash order and used without truncation. A
    document is skipped if its chunks would push the sample over ``max_bytes``. Training is
    deterministic.

    Null or out-of-range labels and labels with a null or unknown id are ignored. Duplicate ids use
    their lowest label. Unless both classes are present, all texts get the same score.
    """

    def serialize_chunks(texts: pa.Array) -> pa.Array:
        chunks, offsets = chunk_texts(texts)
        return pa.array(
            [doc.tobytes() for doc in np.split(chunks, offsets[1:-1])], pa.binary()
        )

    sort_keys = F.xxhash64(F.lit(seed), "doc_id"), "doc_id"
    sampled_labels = checkpoint_rows(
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").cast("int").alias("quality"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(*sort_keys)
        .limit(max_examples)
    )
    chunked = checkpoint_rows(
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .withColumn("chunks", map_texts(valid_utf8_text(), serialize_chunks, "binary"))
        .groupBy("doc_id", "quality")
        .agg(F.min("chunks").alias("chunks"))
    )
    sizes = chunked.select("doc_id", F.octet_length("chunks")).orderBy(*sort_keys)
    skipped_ids, remaining_bytes = [], max_bytes
    for doc_id, size in sizes.collect():
        if size <= remaining_bytes:
            remaining_bytes -= size
        else:
            skipped_ids.append(doc_id)
    sample = (
        chunked.filter(~F.col("doc_id").isin(skipped_ids)).toArrow().sort_by("doc_id")
    )
    examples = [
        np.frombuffer(chunks, np.uint8).reshape(-1, CHUNK_BYTES)
        for chunks in sample["chunks"].to_pylist()
    ]
    return fit(examples, sample["quality"].to_numpy(), steps, seed)


def quality_score(model: ByteNet) -> Column:
    """Return the probability that ``text`` is high quality, based only on its full byte content.

    Null text is scored as an empty string, which is encoded as one padding chunk. Scores are
    rounded to six decimal places.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(*chunk_texts(texts)).round(6), pa.float64())

    return map_texts(valid_utf8_text(), score_batch, "double")


def score_quality(docs: DataFrame, model: ByteNet) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 if the score is at least 0.5) without a shuffle.

    Null, empty and long texts are scored as in ``quality_score``, and duplicate rows get the same
    score. Existing columns with these names are overwritten. Empty input returns no rows.
    """
    scored = docs.withColumn("score", quality_score(model))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: ByteNet, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that score at least ``min_score``, with their columns unchanged."""
    return docs.filter(quality_score(model) >= min_score)
