"""Word-based language identification with backoff to character n-grams.

A known word is scored by its log frequency in each language. An out-of-vocabulary word gets the
mean score of its longest known character n-grams, backing off to shorter ones only if none is
known (Jauhiainen, Lindén and Jauhiainen, "HeLI, a Word-Based Backoff Method for Language
Identification", 2016).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crestline.llm.arrays import (
    lengths_to_offsets,
    gram_hashes,
    parent_indices,
    concat_ranges,
)
from crestline.llm.batches import map_texts, rebatch_by_text_size, iter_text_slices
from crestline.llm.documents import valid_utf8_text, with_struct_fields
from crestline.llm.steps import prepare_join_side, broadcast_model, checkpoint_rows
from crestline.llm.words import TokenizedTexts, hash_words

UNDETERMINED = "und"

# Counts are grouped by n-gram order (length). This sentinel order denotes a whole word.
_WHOLE_WORD = 0
_MAX_PENDING_COUNTS = 1 << 20


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A sparse table of per-language feature scores, sorted by the hashes in ``features``.

    Each gain is ``log(frequency / floor)`` for one feature and language, where the floor is the
    default frequency for missing entries. ``languages`` is sorted by descending training word count.
    """

    languages: Sequence[str]
    longest_gram: int
    features: np.ndarray
    language_codes: np.ndarray
    gains: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return ``lang_pred`` and ``score`` for each text."""
        words = TokenizedTexts(texts)
        has_letter = _has_letter(words.vocabulary)
        scores = np.zeros((len(words.vocabulary), len(self.languages)), np.float32)
        scores[has_letter] = self._word_scores(words.vocabulary.filter(has_letter))

        text_idx = parent_indices(words.bounds)
        word_counts = np.bincount(text_idx, has_letter[words.codes], len(texts))
        sums = [
            np.bincount(text_idx, column[words.codes], len(texts))
            for column in scores.T
        ]
        means = np.array(sums) / np.maximum(word_counts, 1)
        confidence = 1 / np.exp(means - means.max(axis=0)).sum(axis=0)
        is_scorable = (word_counts > 0) & (len(self.features) > 0)
        labels = np.where(
            is_scorable, np.array(self.languages, object)[means.argmax(0)], UNDETERMINED
        )
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), pa.array(confidence * is_scorable)],
            ["lang_pred", "score"],
        )

    def _word_scores(self, words: pa.Array) -> np.ndarray:
        scores = np.zeros((len(words), len(self.languages)))
        unscored = np.arange(len(words))
        for order in (_WHOLE_WORD, *range(self.longest_gram, 0, -1)):
            features, word_idx = _extract_features(words.take(unscored), order)
            starts = np.searchsorted(self.features, features, "left")
            n_matches = np.searchsorted(self.features, features, "right") - starts
            n_known = np.bincount(word_idx, n_matches > 0, len(unscored))
            entry_idx = concat_ranges(starts, n_matches)
            entry_word_idx = np.repeat(word_idx, n_matches)
            score_idx = unscored[entry_word_idx], self.language_codes[entry_idx]
            np.add.at(
                scores, score_idx, self.gains[entry_idx] / n_known[entry_word_idx]
            )
            unscored = unscored[n_known == 0]
        return scores


def train_language_model(
    docs_df: DataFrame, max_ngram_length: int = 4, max_entries: int = 4_000_000
) -> LanguageModel:
    """Train a model from word and character n-gram counts over each ``text`` with a ``lang``.

    All rows are counted, including duplicates. The model keeps every feature if they fit in
    ``max_entries`` entries of 16 bytes each. Otherwise it keeps the most frequent ones, and rarer
    words back off to character n-grams. Rows with a null language or no letters are ignored.
    """

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["word"]):
                for order in range(max_ngram_length + 1):
                    yield from _feature_counts(batch[row_slice], order).to_batches()

    def sum_by(df: DataFrame, *group_cols: str) -> DataFrame:
        return df.groupBy(*group_cols).agg(F.sum("n").alias("n"))

    texts_df = docs_df.select(
        F.col("lang").cast("string"), valid_utf8_text().alias("text")
    ).dropna()
    words_df = texts_df.mapInArrow(_count_words, "lang string, word string, n bigint")
    features_df = sum_by(words_df, "lang", "word").mapInArrow(
        count_features, "lang string, order int, feature bigint, n bigint"
    )
    counts_df = checkpoint_rows(sum_by(features_df, "lang", "order", "feature"))
    totals_df = prepare_join_side(
        sum_by(counts_df, "lang", "order").withColumnRenamed("n", "total")
    )

    word_totals = totals_df.filter(F.col("order") == _WHOLE_WORD).collect()
    languages = [
        row.lang for row in sorted(word_totals, key=lambda row: (-row.total, row.lang))
    ]
    frequencies_df = counts_df.join(totals_df, ["lang", "order"]).select(
        "feature", "lang", (F.col("n") / F.col("total")).alias("frequency")
    )
    floor = _frequency_floor(frequencies_df, max_entries)
    gain = F.log(F.col("frequency") / floor).cast("float")
    entries = (
        frequencies_df.filter(F.col("frequency") > floor)
        .select("feature", "lang", gain.alias("gain"))
        .toArrow()
        .sort_by([("feature", "ascending"), ("lang", "ascending")])
    )
    return LanguageModel(
        languages or [UNDETERMINED],
        max_ngram_length,
        entries["feature"].to_numpy(),
        pc.index_in(entries["lang"], pa.array(languages, pa.string())).to_numpy(),
        entries["gain"].to_numpy(),
    )


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, computed from all words in ``text`` and no other column.

    The score is the softmax of the mean per-word log-likelihoods. Texts that are null, empty or
    have no letters get ``und`` and 0, as do all texts if the model has no features. Ties are broken
    by highest training word count, then by language name. Duplicate rows get the same prediction,
    and existing ``lang_pred`` and ``score`` columns are overwritten.
    """
    model_bc = broadcast_model(docs_df.sparkSession, model)
    prediction = map_texts(
        valid_utf8_text(),
        lambda texts: model_bc.value.predict(texts),
        "lang_pred string, score double",
    )
    return with_struct_fields(docs_df, prediction)


def _frequency_floor(frequencies_df: DataFrame, max_entries: int) -> float:
    """Return the highest frequency pruned by ``max_entries``, or half the lowest if all fit."""
    # The unpartitioned window stays small: n words have fewer than sqrt(2 n) distinct counts.
    histogram_df = frequencies_df.groupBy("frequency").count()
    cumulative_entries = F.sum("count").over(Window.orderBy(F.desc("frequency")))
    max_pruned_frequency = F.max(
        F.when(F.col("entries") > max_entries, F.col("frequency"))
    )
    floor = F.coalesce(max_pruned_frequency, F.min("frequency") / 2, F.lit(1.0))
    return histogram_df.withColumn("entries", cumulative_entries).agg(floor).first()[0]


def _has_letter(words: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(words, r"\pL").to_numpy(zero_copy_only=False)


def _extract_features(words: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes of the words or their character n-grams, and each hash's word index.

    Words are padded with a space on each side when ``order`` is greater than 1.
    """
    if order == _WHOLE_WORD:
        return hash_words(words).view(np.int64), np.arange(len(words))
    pad = " " if order > 1 else ""
    lengths = pc.utf8_length(words).to_numpy() + 2 * len(pad)
    padded = "".join(
        f"{pad}{word}{pad}" for word in words.to_numpy(zero_copy_only=False)
    )
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
    hashes, offsets = gram_hashes(code_points, lengths_to_offsets(lengths), order)
    word_idx = parent_indices(offsets)
    is_full_ngram = lengths[word_idx] >= order
    return hashes[is_full_ngram].view(np.int64), word_idx[is_full_ngram]


def _sum_counts(counts: pa.Table) -> pa.Table:
    keys = counts.column_names[:-1]
    sums = counts.group_by(keys, use_threads=False).aggregate([("n", "sum")])
    return sums.select([*keys, "n_sum"]).rename_columns(counts.column_names)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count words per language, pre-aggregating within each task in a bounded buffer."""
    pending: list[pa.Table] = []
    for batch in rebatch_by_text_size(batches):
        words = TokenizedTexts(batch["text"])
        languages = batch["lang"].dictionary_encode()
        lang_codes = np.repeat(
            languages.indices.to_numpy(), np.diff(words.bounds)
        ).astype(np.int64)
        packed_pairs = (lang_codes << 32 | words.codes)[
            _has_letter(words.vocabulary)[words.codes]
        ]
        pairs, counts = np.unique(packed_pairs, return_counts=True)
        columns = languages.dictionary.take(pairs >> 32), words.vocabulary.take(
            pairs & 0xFFFFFFFF
        )
        pending.append(pa.table([*columns, counts], ["lang", "word", "n"]))
        if sum(map(len, pending)) >= _MAX_PENDING_COUNTS:
            yield from _sum_counts(pa.concat_tables(pending)).to_batches()
            pending = []
    if pending:
        yield from _sum_counts(pa.concat_tables(pending)).to_batches()


def _feature_counts(word_counts: pa.RecordBatch, order: int) -> pa.Table:
    features, word_idx = _extract_features(word_counts["word"], order)
    orders = np.full(len(word_idx), order, np.int32)
    columns = [
        word_counts["lang"].take(word_idx),
        orders,
        features,
        word_counts["n"].take(word_idx),
    ]
    return _sum_counts(pa.table(columns, ["lang", "order", "feature", "n"]))
