"""Latent semantic analysis (LSA) of short passages using a distributed randomized SVD.

The matrix has an L2-normalized TF-IDF row for every passage of the corpus and of the query texts.
Both parts have the same total weight: the corpus identifies the common components, and the queries
keep their rare terms from being lost to truncation. The vocabulary is limited to query terms,
since no other term can make a passage similar to a query.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import iadd

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crestline.llm.arrays import (
    lengths_to_offsets,
    from_list_array,
    parent_indices,
    slice_by_cost,
    concat_ranges,
    batch_by_length,
    value_counts_within,
    to_list_array,
)
from crestline.llm.batches import rebatch_by_text_size
from crestline.llm.steps import broadcast_model
from crestline.llm.words import WordCounts, TokenizedTexts, find_term_indices

PASSAGE_WORDS = 16

_PASSAGE_STRIDE = PASSAGE_WORDS // 2
_OVERSAMPLING = 8
_ROW_BATCH_SIZE = 1024
_CELL_BATCH_SIZE = 512
_DENSE_COLUMNS = 64


def passage_bounds(words: TokenizedTexts) -> np.ndarray:
    """Return the offsets that split each text into non-overlapping passages."""
    return _chunk_offsets(words.bounds, PASSAGE_WORDS)[0]


@dataclass(frozen=True, eq=False)
class Passages:
    """L2-normalized passage ``vectors``, with each passage's text index and start word offset."""

    texts: np.ndarray
    starts: np.ndarray
    vectors: np.ndarray


@dataclass(frozen=True, eq=False)
class LatentSpace:
    """Embeddings for the sorted word hashes in ``terms``; out-of-vocabulary words map to zeros."""

    terms: np.ndarray
    vectors: np.ndarray

    def embed(self, words: TokenizedTexts) -> Iterator[Passages]:
        """Embed the texts as passages with 50% overlap, yielding batches of bounded size."""
        chunk_offsets, text_offsets = _chunk_offsets(words.bounds, _PASSAGE_STRIDE)
        text_ids = parent_indices(text_offsets)
        lengths = np.diff(chunk_offsets)
        padded = np.full((len(text_ids) + 1, _PASSAGE_STRIDE), len(self.terms))
        term_ids = find_term_indices(self.terms, words.hashes())
        padded.ravel()[
            concat_ranges(np.arange(len(text_ids)) * _PASSAGE_STRIDE, lengths)
        ] = term_ids
        starts = chunk_offsets[:-1] - words.bounds[text_ids]
        has_next = np.append(text_ids[1:] == text_ids[:-1], False)

        for batch_start in range(0, len(text_ids), _ROW_BATCH_SIZE):
            batch = slice(
                batch_start, min(batch_start + _ROW_BATCH_SIZE, len(text_ids))
            )
            batch_term_ids = padded[batch_start : batch.stop + 1].T
            sums = reduce(
                iadd, (self.vectors.take(ids, axis=0) for ids in batch_term_ids)
            )
            vectors = sums[:-1] + sums[1:]
            last_chunks = np.flatnonzero(~has_next[batch])
            vectors[last_chunks] = sums[last_chunks]
            norms = np.sqrt(np.einsum("pk,pk->p", vectors, vectors))
            is_valid = (has_next[batch] | (starts[batch] == 0)) & (norms > 0)
            vectors = vectors.compress(is_valid, axis=0)
            vectors /= norms[is_valid, None]
            yield Passages(text_ids[batch][is_valid], starts[batch][is_valid], vectors)

    def best_cosine(self, query: np.ndarray, stretch: np.ndarray) -> float:
        """Return the maximum cosine similarity between sliding windows of two word hash arrays.

        Windows are no longer than the query, so surrounding words do not dilute a short match.
        """
        window_size = min(len(query), PASSAGE_WORDS)
        left, right = (
            self._sliding(hashes, window_size) for hashes in (query, stretch)
        )
        batches = slice_by_cost(np.full(len(left), len(right)), _ROW_BATCH_SIZE**2)
        return max(float((left[batch] @ right.T).max()) for batch in batches)

    def _sliding(self, hashes: np.ndarray, window_size: int) -> np.ndarray:
        vectors = self.vectors[find_term_indices(self.terms, hashes)]
        sums = sliding_window_view(vectors, min(window_size, len(hashes)), axis=0).sum(
            axis=2
        )
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        return sums / np.where(norms > 0, norms, 1)


def fit_latent_space(
    corpus: DataFrame,
    queries: TokenizedTexts,
    counts: Broadcast,
    rank: int,
    seed: int = 0,
) -> LatentSpace:
    """Fit the top right singular vectors in a single pass over the corpus's ``text`` column.

    The pass applies the matrix and its transpose to random probe vectors. The product spans the
    top components, which are recovered with the Nystrom method (Halko, Martinsson and Tropp,
    "Finding Structure with Randomness", 2011). Matrix rows are never materialized or shuffled:
    each task emits only its partial product.
    """
    terms = np.unique(queries.hashes())
    gaussian = np.random.default_rng(seed).standard_normal(
        (len(terms), rank + _OVERSAMPLING)
    )
    probes = np.linalg.qr(gaussian)[0].astype(np.float32)
    sketch = _corpus_product(corpus, terms, counts, probes) / max(counts.value.units, 1)
    query_weight = 1 / (len(passage_bounds(queries)) - 1)
    sketch += query_weight * _gram_product(queries, terms, counts.value, probes)

    eigenvalues, eigenvectors = np.linalg.eigh(probes.T @ sketch)
    is_significant = eigenvalues > 1e-5 * eigenvalues[-1]
    factor = (
        sketch @ eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    )
    components, singular_values, _ = np.linalg.svd(factor, full_matrices=False)
    # Dividing by the singular values is the standard LSA fold-in and whitens the components. Clamp
    # the divisor so components weaker than one query passage cannot dominate when texts are few.
    whitened = components / np.maximum(singular_values, query_weight**0.5)
    projection = whitened[:, :rank] * _idf(counts.value, terms)[:, None]
    vectors = np.vstack([projection, np.zeros(projection.shape[1])])
    return LatentSpace(terms, vectors.astype(np.float32))


def _chunk_offsets(
    offsets: np.ndarray, chunk_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return offsets of chunks of up to ``chunk_size`` values, and per-list offsets into them."""
    chunk_counts = -(-np.diff(offsets) // chunk_size)
    starts = np.repeat(offsets[:-1], chunk_counts) + chunk_size * concat_ranges(
        0, chunk_counts
    )
    return np.append(starts, offsets[-1]), lengths_to_offsets(chunk_counts)


def _idf(counts: WordCounts, hashes: np.ndarray) -> np.ndarray:
    return np.log1p((counts.units + 1) / (counts.of(hashes) + 1))


def _corpus_product(
    corpus: DataFrame, terms: np.ndarray, counts: Broadcast, matrix: np.ndarray
) -> np.ndarray:
    broadcast = broadcast_model(corpus.sparkSession, (terms, matrix))
    shape = matrix.shape

    def compute_partial_product(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vocabulary, factor = broadcast.value
        total = np.zeros(shape)
        for batch in rebatch_by_text_size(batches):
            total += _gram_product(
                TokenizedTexts(batch["text"]), vocabulary, counts.value, factor
            )
        term_ids = np.flatnonzero(total.any(axis=1))
        rows = to_list_array(
            total[term_ids].astype(np.float32).ravel(),
            np.arange(len(term_ids) + 1) * shape[1],
        )
        yield pa.record_batch({"term": term_ids, "part": rows})

    sum_exprs = ", ".join(f"sum(part[{index}])" for index in range(shape[1]))
    totals = (
        corpus.select("text")
        .mapInArrow(compute_partial_product, "term bigint, part array<float>")
        .groupBy("term")
        .agg(F.expr(f"array({sum_exprs})").alias("total"))
        .toArrow()
    )
    broadcast.unpersist()
    product, (values, _) = np.zeros(shape), from_list_array(
        totals["total"].combine_chunks()
    )
    product[totals["term"].to_numpy()] = values.reshape(-1, shape[1])
    return product


def _gram_product(
    words: TokenizedTexts, terms: np.ndarray, counts: WordCounts, matrix: np.ndarray
) -> np.ndarray:
    """Compute ``A.T @ A @ matrix``, where ``A`` has one TF-IDF row per passage.

    A few frequent terms account for most nonzeros in ``A``, so their columns are cheaper to
    multiply as a dense matrix.
    """
    offsets = passage_bounds(words)
    rows, hashes, frequencies = value_counts_within(words.hashes(), offsets)
    weights = frequencies * _idf(counts, hashes)
    norms = np.sqrt(np.bincount(rows, weights**2))

    columns = find_term_indices(terms, hashes)
    in_vocab = np.flatnonzero(columns < len(terms))
    rows, columns = rows[in_vocab], columns[in_vocab]
    weights = (weights[in_vocab] / norms[rows]).astype(np.float32)

    top_terms = np.argsort(np.bincount(columns, minlength=len(terms)))[-_DENSE_COLUMNS:]
    term_to_dense = np.full(len(terms), -1)
    term_to_dense[top_terms] = np.arange(len(top_terms))
    dense_columns = term_to_dense[columns]
    common = np.flatnonzero(dense_columns >= 0)
    rare = np.flatnonzero(dense_columns < 0)
    dense = np.zeros((len(offsets) - 1, len(top_terms)), np.float32)
    dense[rows[common], dense_columns[common]] = weights[common]
    rows = rows[rare]
    columns = columns[rare]
    weights = weights[rare]

    projected = _sparse_product(rows, columns, weights, len(dense), matrix)
    for batch_start in range(0, len(dense), _ROW_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _ROW_BATCH_SIZE)
        projected[batch] += dense[batch] @ matrix[top_terms]
    order = np.argsort(columns << 32 | rows)
    product = _sparse_product(
        columns[order], rows[order], weights[order], len(terms), projected
    )
    product[top_terms] = dense.T @ projected
    return product


def _sparse_product(
    rows: np.ndarray,
    columns: np.ndarray,
    weights: np.ndarray,
    num_rows: int,
    matrix: np.ndarray,
) -> np.ndarray:
    """Multiply a sparse COO matrix, with entries sorted by row, by a dense matrix.

    Rows with the same number of nonzeros are multiplied in one batched operation.
    """
    product = np.zeros((num_rows, matrix.shape[1]), np.float32)
    for row_ids, entries in batch_by_length(
        lengths_to_offsets(np.bincount(rows)), _CELL_BATCH_SIZE
    ):
        factors = matrix.take(columns[entries], axis=0)
        product[row_ids] = np.einsum("cr,crk->rk", weights[entries], factors)
    return product
