"""Tests for the quality classifier: gradients, chunk coverage and held-out accuracy."""

import random

import numpy as np
import pyarrow as pa
import pytest

from crestline.llm import convnet, queries
from crestline.llm.convnet import CHUNK_BYTES, CHUNK_OVERLAP, ByteNet, chunk_texts
from crestline.llm.quality import drop_low_quality, score_quality, train_quality_model
from crestline.sources.tables import read_table
from tests.llm.corpora import (
    generate_vocabulary,
    sample_zipf_words,
    table,
    with_clashing_columns,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


@pytest.mark.parametrize(
    "length", [0, 1, CHUNK_BYTES, CHUNK_BYTES + 1, 5 * CHUNK_BYTES + 7]
)
def test_chunks_contain_every_overlap_sized_substring(length):
    text = "".join(random.Random(length).choices("abcdefgh", k=length))
    chunks, bounds = chunk_texts(pa.array(["before", text, "after"]))
    text_chunks = [chunk.tobytes() for chunk in chunks[bounds[1] : bounds[2]]]
    substrings = (
        text[start : start + CHUNK_OVERLAP].encode() for start in range(length + 1)
    )
    assert all(
        any(substring in chunk for chunk in text_chunks) for substring in substrings
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    net = ByteNet(*(w + rng.normal(0, 0.1, w.shape) for w in ByteNet.untrained(rng)))
    texts = ["".join(map(chr, rng.integers(32, 127, size))) for size in (50, 500, 1200)]
    chunks, bounds = chunk_texts(pa.array(texts))
    labels = np.array([0, 1, 0])

    def loss(name, delta):
        perturbed = net._replace(**{name: getattr(net, name) + delta})
        return -np.log(abs(1 - labels - perturbed.probabilities(chunks, bounds))).mean()

    for name, gradient in net.gradient(chunks, bounds, labels)._asdict().items():
        delta = rng.normal(0, 1e-7, gradient.shape)
        finite_difference = (loss(name, delta) - loss(name, -delta)) / 2
        assert (gradient * delta).sum() == pytest.approx(
            finite_difference, rel=1e-3
        ), name


def test_held_out_accuracy(spark, medium_tables):
    result = queries.quality_classifier(spark, medium_tables).cache()
    test_df = result.filter("held_out").join(
        read_table(spark, medium_tables, "labels"), "doc_id"
    )
    rows = test_df.collect()
    for label, min_recall in ((0, 0.85), (1, 0.97)):
        assert (
            np.mean([row.predicted == label for row in rows if row.quality == label])
            >= min_recall
        )
    assert result.count() == read_table(spark, medium_tables, "documents").count()


def test_learns_to_detect_junk_in_one_chunk_of_long_document(spark):
    rng = random.Random(3)
    vocabulary = generate_vocabulary(rng, 300)

    def make_text(quality):
        clean = " ".join(sample_zipf_words(rng, vocabulary, 2000))[:7000]
        # The synthetic junk falls in the second of 19 chunks.
        return clean if quality else clean[:400] + "$#% " * 75 + clean[700:]

    docs = table(spark, [(i, make_text(i % 2)) for i in range(100)])
    labels = table(spark, [(i, i % 2) for i in range(60)], LABEL_SCHEMA)
    scored = score_quality(
        docs.filter("doc_id >= 60"), train_quality_model(docs, labels, steps=60)
    )
    assert sum(row.predicted == row.doc_id % 2 for row in scored.collect()) == 40


def test_training_samples_whole_documents_within_byte_limit(spark, monkeypatch):
    monkeypatch.setattr("crestline.llm.quality.fit", lambda examples, *_: examples)
    docs = table(spark, [(i, "x" * (3000 if i % 3 else 50_000)) for i in range(12)])
    labels = table(spark, [(i, i % 2) for i in range(12)], LABEL_SCHEMA)
    examples = train_quality_model(docs, labels, max_bytes=50 * CHUNK_BYTES)
    assert [len(chunks) for chunks in examples] == [9] * 5


def test_gradient_accumulation_gives_same_weights(monkeypatch):
    rng = np.random.default_rng(1)
    examples = [
        rng.integers(32, 127, (size, CHUNK_BYTES), np.uint8) for size in (1, 2, 7, 12)
    ]
    labels = np.array([0, 1, 0, 1])
    baseline = convnet.fit(examples, labels, steps=3, seed=0)
    monkeypatch.setattr(convnet, "_SLOPES_AT_ONCE", 5)
    for weights, expected in zip(
        convnet.fit(examples, labels, steps=3, seed=0), baseline
    ):
        assert weights == pytest.approx(expected, abs=1e-3)


def test_edge_case_rows_and_deterministic_training(spark):
    rng = random.Random(2)
    vocabulary = generate_vocabulary(rng, 300)

    def make_text(quality, length=60):
        # Low-quality texts use a synthetic junk separator.
        return (" " if quality else "$$$ ").join(
            sample_zipf_words(rng, vocabulary, length)
        )

    train_df = table(
        spark, [(i, make_text(i % 2)) for i in range(40)] + [(0, None), (None, "no id")]
    )
    edge_case_labels = [(0, 1), (1, None), (None, 0), (99, 0), (3, 7)]
    labels = table(
        spark, [(i, i % 2) for i in range(40)] + edge_case_labels, LABEL_SCHEMA
    )
    model = train_quality_model(with_clashing_columns(train_df), labels, steps=60)
    retrained = train_quality_model(train_df.repartition(5), labels, steps=60)
    assert all(np.array_equal(*pair) for pair in zip(model, retrained))

    clean = make_text(1, 5000)
    rows = [
        (1, None),
        (2, ""),
        (3, clean),
        (3, clean),
        (None, clean + make_text(0, 100_000)),
    ]
    docs = with_clashing_columns(table(spark, rows))
    scores = [row.score for row in score_quality(docs, model).collect()]
    assert 0 <= scores[0] == scores[1] <= 1
    assert scores[2] == scores[3] > 0.5 > scores[4]
    filtered_df = drop_low_quality(docs, model)
    assert filtered_df.columns == docs.columns
    assert filtered_df.count() == sum(score >= 0.5 for score in scores)
    assert score_quality(table(spark, []), model).collect() == []


@pytest.mark.parametrize("labels, score", [([], 1 / 2), ([(1, 1)], 2 / 3)])
def test_score_is_constant_when_a_class_is_missing(spark, labels, score):
    docs = table(spark, [(1, "one"), (2, "two")])
    scored = score_quality(
        docs, train_quality_model(docs, table(spark, labels, LABEL_SCHEMA))
    )
    assert [row.score for row in scored.collect()] == pytest.approx([score] * 2)
