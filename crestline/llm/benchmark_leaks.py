"""Detect benchmark contamination: documents that leak items verbatim or in paraphrase.

Each corpus passage is compared with every item's passages by cosine similarity in a latent semantic
space, and the words around each candidate are verified against the item. Similarity also depends on
passage boundaries and the words surrounding a leak, so an exact word search follows to catch leaks
that the similarity search missed.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from crestline.llm.batches import map_texts
from crestline.llm.documents import (
    doc_key,
    drop_documents,
    valid_utf8_text,
    join_doc_results,
)
from crestline.llm.latent import (
    PASSAGE_WORDS,
    LatentSpace,
    fit_latent_space,
    passage_bounds,
)
from crestline.llm.steps import prepare_join_side, broadcast_model, checkpoint_rows
from crestline.llm.word_search import WordSearch
from crestline.llm.words import WordCounts, TokenizedTexts, count_words

_LEAK_FIELDS = {
    "item_id": pa.int64(),
    "evidence": pa.string(),
    "overlap": pa.float64(),
    "cosine": pa.float64(),
    "found_by": pa.string(),
}
_ARROW_LEAKS = pa.list_(pa.struct(_LEAK_FIELDS))
_LEAKS_TYPE = from_arrow_type(_ARROW_LEAKS).simpleString()
_COUNT_SLOTS = 1 << 20


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for deciding whether a document span leaks a benchmark item.

    A span covers twice the item's length, plus its answer and one passage on either side. Its
    *overlap* is the fraction of the item's words in their longest common subsequence (LCS). The
    evidence types are:

    - ``overlap``: the overlap is at least ``min_overlap``;
    - ``answer``: it is at least ``min_overlap_with_answer`` and the span contains the answer;
    - ``quote``: the span contains ``quote_words`` consecutive words of the item.

    Candidate spans are first taken around passages whose cosine similarity to an item passage is at
    least ``min_cosine`` in a ``rank``-dimensional space. Any other span with evidence is also a
    leak. For items shorter than a passage, these other spans omit the two extra passages to avoid
    chance matches.

    An item without an answer is treated as a completion task, with its last ``ending_words`` words
    as the answer. Items with fewer than ``min_words`` words are skipped because they match by
    chance.
    """

    rank: int = 128
    min_cosine: float = 0.7
    min_overlap: float = 0.7
    min_overlap_with_answer: float = 0.5
    quote_words: int = 13
    ending_words: int = 5
    min_words: int = 5


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    block_bytes: int = 1 << 20,
) -> DataFrame:
    """Return one row per input row and leaked item, with ``evidence``, ``overlap`` and ``cosine``.

    ``found_by`` is ``cosine`` if the similarity search found the leak, and ``words`` if only the
    subsequent exact word search did.

    ``benchmark`` has ``item_id``, ``text`` and optionally ``answer``. It is processed in blocks of
    about ``block_bytes`` to limit the broadcast size. Each block takes two passes over the corpus,
    neither of which shuffles document text.

    Null and empty documents have no leaks, and long documents are searched in full. Null, empty and
    too-short items are ignored, and duplicate items count once. IDs are only passed through, so
    they may be null or duplicated. If either input is empty, the result is empty.
    """
    texts_df = docs.select(doc_key().alias("doc_key"), valid_utf8_text().alias("text"))
    counts = broadcast_model(
        docs.sparkSession, count_words(texts_df, _COUNT_SLOTS, passage_bounds)
    )
    empty_df = texts_df.limit(0).select(
        "doc_key", F.inline(F.array().cast(_LEAKS_TYPE))
    )
    blocks = _iter_item_blocks(benchmark, criteria.min_words, block_bytes)
    leak_dfs = (
        _search_item_block(texts_df, items, counts, criteria) for items in blocks
    )
    return reduce(DataFrame.union, leak_dfs, empty_df).select("doc_key.doc_id", "*")


def flag_leaks(
    docs: DataFrame, benchmark: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Add a ``contaminated`` flag, the leaked ``item_ids`` and the maximum ``overlap`` to each row.

    Input columns with these names are replaced. Edge cases are handled as in ``find_leaks``.
    """

    def build_leak_columns(leak: Column) -> dict[str, Column]:
        return {
            "contaminated": leak.isNotNull(),
            "item_ids": F.coalesce(leak["item_ids"], F.array().cast("array<bigint>")),
            "overlap": F.coalesce(leak["overlap"], F.lit(0.0)),
        }

    leaks_by_doc = find_leaks(docs, benchmark, criteria).groupBy("doc_key")
    summary_df = leaks_by_doc.agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.max("overlap").alias("overlap"),
    )
    return join_doc_results(docs, prepare_join_side(summary_df), build_leak_columns)


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Drop rows in which ``find_leaks`` detects a leak, leaving the rest unchanged."""
    contaminated_keys = (
        find_leaks(docs, benchmark, criteria).select("doc_key").distinct()
    )
    return drop_documents(docs, prepare_join_side(contaminated_keys))


def common_subsequence_length(first: Sequence[int], second: Sequence[int]) -> int:
    """Return the length of the longest common subsequence, using a bit-parallel algorithm."""
    return _subsequence_length(_places(first), len(first), second)


def _places(symbols: Sequence[int]) -> dict[int, int]:
    """Map each symbol to a bitmask of the positions where it occurs."""
    masks = defaultdict(int)
    for position, symbol in enumerate(symbols):
        masks[symbol] |= 1 << position
    return masks


def _subsequence_length(
    masks: dict[int, int], length: int, other: Sequence[int]
) -> int:
    unmatched = full_mask = (1 << length) - 1
    for mask in filter(None, map(masks.get, other)):
        if matches := unmatched & mask:
            unmatched = (unmatched + matches | unmatched - matches) & full_mask
    return length - unmatched.bit_count()


def _iter_item_blocks(
    benchmark: DataFrame, min_words: int, block_bytes: int
) -> Iterator[pa.Table]:
    answer = valid_utf8_text("answer") if "answer" in benchmark.columns else F.lit("")
    items = benchmark.select(
        F.col("item_id").cast("bigint"),
        valid_utf8_text().alias("text"),
        answer.alias("answer"),
    ).distinct()
    total_bytes = (
        items.agg(F.sum(F.octet_length(F.concat("text", "answer")) + 8)).first()[0] or 0
    )
    n_blocks = math.ceil(total_bytes / block_bytes)
    for block in range(n_blocks):
        table = items.where(
            F.pmod(F.xxhash64(*items.columns), F.lit(n_blocks)) == block
        ).toArrow()
        lengths = np.diff(TokenizedTexts(table["text"].combine_chunks()).bounds)
        if eligible := table.filter(lengths >= min_words):
            yield eligible.sort_by(
                [(name, "ascending") for name in eligible.column_names]
            )


def _search_item_block(
    docs: DataFrame, items: pa.Table, counts: Broadcast, criteria: LeakCriteria
) -> DataFrame:
    words = TokenizedTexts(items["text"].combine_chunks())
    space = fit_latent_space(docs, words, counts, criteria.rank)
    index = broadcast_model(
        docs.sparkSession, _ItemIndex(items, words, space, counts.value, criteria)
    )
    leaks = map_texts(
        F.col("text"), lambda batch: index.value.leaks(batch), _LEAKS_TYPE
    )
    leaks_df = checkpoint_rows(docs.select("doc_key", F.inline(leaks)))
    index.unpersist()
    return leaks_df


def _word_lists(words: TokenizedTexts) -> list[list[int]]:
    return [hashes.tolist() for hashes in np.split(words.hashes(), words.bounds[1:-1])]


def _runs(words: Sequence[int], n: int) -> Iterator[tuple[int, ...]]:
    return zip(*(words[offset:] for offset in range(n)))


class _ItemIndex:
    """Passage embeddings and an exact word search index for one block of benchmark items."""

    def __init__(
        self,
        items: pa.Table,
        words: TokenizedTexts,
        space: LatentSpace,
        counts: WordCounts,
        criteria: LeakCriteria,
    ) -> None:
        self._space, self._criteria = space, criteria
        self._ids = items["item_id"].to_pylist()
        self._words = _word_lists(words)
        self._answers = _word_lists(TokenizedTexts(items["answer"].combine_chunks()))
        self._places: dict[int, dict[int, int]] = {}
        self._passages = list(space.embed(words))
        lengths = np.diff(words.bounds)
        padding = np.where(lengths < PASSAGE_WORDS, 0, PASSAGE_WORDS) + lengths // 2
        self._widths = lengths + list(map(len, self._answers)) + 2 * padding
        self._word_search = WordSearch(
            words,
            [self._answer(item) for item in range(len(items))],
            counts,
            self._widths,
            criteria.min_overlap,
            criteria.min_overlap_with_answer,
            criteria.quote_words,
        )

    def leaks(self, texts: pa.Array) -> pa.ListArray:
        """Return the highest-overlap match for every item leaked by each text."""
        words = TokenizedTexts(texts)
        hashes = np.split(words.hashes(), words.bounds[1:-1])
        best_matches: list[dict[int, tuple]] = [{} for _ in range(len(texts))]

        def get_best_overlap(doc: int, item: int) -> float:
            return best_matches[doc][item][2] if item in best_matches[doc] else 0

        candidates = sorted(
            self._candidates(words).items(), key=lambda hit: (-hit[1], hit[0])
        )
        for (doc, item, start), cosine in candidates:
            if get_best_overlap(doc, item) == 1:
                continue
            length = len(self._words[item])
            padding = PASSAGE_WORDS + length // 2
            stop = start + length + len(self._answers[item]) + padding
            span = hashes[doc][max(start - padding, 0) : stop].tolist()
            evidence, overlap = self._check(item, span)
            if evidence and overlap > get_best_overlap(doc, item):
                best_matches[doc][item] = (
                    self._ids[item],
                    evidence,
                    overlap,
                    cosine,
                    "cosine",
                )
        cosine_hits = {
            (doc, item) for doc, matches in enumerate(best_matches) for item in matches
        }
        for doc, item, start, stop in self._word_search.regions(words):
            if leak := self._best_stretch(
                item, hashes[doc][start:stop], get_best_overlap(doc, item)
            ):
                best_matches[doc][item] = *leak, (
                    "cosine" if (doc, item) in cosine_hits else "words"
                )
        return pa.array(
            [list(matches.values()) for matches in best_matches], _ARROW_LEAKS
        )

    def _candidates(self, words: TokenizedTexts) -> dict[tuple[int, int, int], float]:
        """Return the maximum cosine similarity per (document, item, aligned start position)."""
        candidates: dict[tuple[int, int, int], float] = {}
        threshold = self._criteria.min_cosine
        for doc_passages in self._space.embed(words):
            for item_passages in self._passages:
                cosines = doc_passages.vectors @ item_passages.vectors.T
                hits = np.flatnonzero(cosines.max(axis=1, initial=-1) >= threshold)
                hit_idx, cols = np.divmod(
                    np.flatnonzero(cosines[hits] >= threshold), cosines.shape[1]
                )
                rows = hits[hit_idx]
                starts = doc_passages.starts[rows] - item_passages.starts[cols]
                docs = doc_passages.texts[rows].tolist()
                items = item_passages.texts[cols].tolist()
                keys = zip(docs, items, starts.tolist())
                for key, cosine in zip(keys, cosines[rows, cols].tolist()):
                    candidates[key] = max(candidates.get(key, 0), round(cosine, 3))
        return candidates

    def _best_stretch(
        self, item: int, region: np.ndarray, best_overlap: float
    ) -> tuple | None:
        """Return the region's highest-overlap leak, or None if none exceeds ``best_overlap``.

        Uses branch and bound: a subspan never has stronger evidence than the span containing it, so
        only spans that could improve the result are bisected.
        """
        width = self._widths[item]
        stack = [region]
        best_match = None
        while stack and best_overlap < 1:
            span = stack.pop()
            evidence, overlap = self._check(item, span.tolist())
            if not evidence or overlap <= best_overlap:
                continue
            if len(span) <= width:
                best_match = (evidence, span)
                best_overlap = overlap
            else:
                middle = (len(span) - width) // 2
                stack += [span[middle + 1 :], span[: middle + width]]
        if best_match is None:
            return None
        evidence, best_span = best_match
        cosine = self._space.best_cosine(
            np.array(self._words[item], np.uint64), best_span
        )
        return self._ids[item], evidence, best_overlap, round(cosine, 3)

    def _answer(self, item: int) -> list[int]:
        return self._answers[item] or self._words[item][-self._criteria.ending_words :]

    def _check(self, item: int, stretch: list[int]) -> tuple[str | None, float]:
        """Return a span's evidence type and overlap, or ``(None, 0)`` if it is not a leak."""
        criteria = self._criteria
        words = self._words[item]
        if item not in self._places:
            self._places[item] = _places(words)
        masks = self._places[item]
        quote_len = criteria.quote_words
        # Most spans share too few words with the item to be a leak, so skip the LCS for them.
        match_mask = sum(map(masks.get, masks.keys() & stretch))
        threshold = min(criteria.min_overlap, criteria.min_overlap_with_answer)
        if (
            match_mask.bit_count() / len(words) < threshold
            and "1" * quote_len not in f"{match_mask:b}"
        ):
            return None, 0
        lcs_len = _subsequence_length(masks, len(words), stretch)
        overlap = lcs_len / len(words)
        if overlap >= criteria.min_overlap:
            return "overlap", overlap
        answer = tuple(self._answer(item))
        if overlap >= criteria.min_overlap_with_answer and answer in _runs(
            stretch, len(answer)
        ):
            return "answer", overlap
        if lcs_len >= quote_len and not set(_runs(words, quote_len)).isdisjoint(
            _runs(stretch, quote_len)
        ):
            return "quote", overlap
        return None, 0
