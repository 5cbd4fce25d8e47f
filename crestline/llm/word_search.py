"""Find candidate text regions that share enough words with a query, with no false negatives."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np

from crestline.llm.arrays import (
    lengths_to_offsets,
    distinct_within,
    gram_hashes,
    parent_indices,
    slice_by_cost,
    range_pairs,
    concat_ranges,
    run_offsets,
)
from crestline.llm.words import WordCounts, TokenizedTexts, find_term_indices

_HIT_BATCH_SIZE = 1 << 18
_POSITION_MASK = 0xFFFFFFFF


class WordSearch:
    """Finds all windows of ``widths`` words that share an exact n-gram or enough words with an item.

    Enough means a fraction ``share`` of the item's words, or ``share_with_answer`` plus every word
    of its answer. A window missing at most m of an item's words contains k of its m + k rarest, so
    only those are probed. The word counts and k affect performance but never the matches found.
    """

    def __init__(
        self,
        items: TokenizedTexts,
        answers: list[list[int]],
        counts: WordCounts,
        widths: np.ndarray,
        share: float,
        share_with_answer: float,
        ngram_size: int,
    ) -> None:
        def sort_by_rarity(
            hashes: np.ndarray, offsets: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            order = np.lexsort((counts.of(hashes), parent_indices(offsets)))
            return np.searchsorted(self._terms, hashes[order]), offsets

        def get_max_misses(min_share: float) -> np.ndarray:
            return lengths - np.ceil(min_share * lengths - 1e-9).astype(np.int64).clip(
                1, lengths
            )

        lengths = np.diff(items.bounds)
        answer_hashes = np.fromiter(chain(*answers), np.uint64)
        self._terms = np.union1d(items.hashes(), answer_hashes)
        self._widths = widths
        self._quote = ngram_size
        self._items = sort_by_rarity(items.hashes(), items.bounds)
        self._answers = sort_by_rarity(
            answer_hashes, lengths_to_offsets(list(map(len, answers)))
        )
        self._spare = get_max_misses(share)
        self._spare_with_answer = get_max_misses(min(share, share_with_answer))
        self._least_hits = 1 + (lengths - self._spare_with_answer) // 6
        n_probes = self._spare_with_answer + self._least_hits
        self._least_hits_unanswered = n_probes - self._spare
        self._probes, self._probe_bounds = distinct_within(
            self._items[0][concat_ranges(items.bounds[:-1], n_probes)],
            lengths_to_offsets(n_probes),
        )
        ngrams, offsets = gram_hashes(items.hashes(), items.bounds, ngram_size)
        order = np.argsort(ngrams)
        self._runs = ngrams[order]
        self._run_items = parent_indices(offsets)[order]

    def regions(self, words: TokenizedTexts) -> Iterator[list[int]]:
        """Yield ``[text, item, start, stop]`` regions. Every matching window lies within one."""
        codes = find_term_indices(self._terms, words.hashes())
        known = np.flatnonzero(codes < len(self._terms))
        for batches in (
            self._quotes(words, known),
            self._shared_words(words, known, codes[known]),
        ):
            for hits in filter(len, batches):
                items = hits >> 32
                positions = hits & _POSITION_MASK
                texts, starts, stops = self._around(words, items, positions)
                is_boundary = (items[1:] != items[:-1]) | (starts[1:] >= stops[:-1])
                first = np.append(True, is_boundary)
                last = np.append(is_boundary, True)
                spans = (
                    np.array([starts[first], stops[last]]) - words.bounds[texts[first]]
                )
                yield from np.column_stack(
                    [texts[first], items[first], *spans]
                ).tolist()

    def _around(
        self, words: TokenizedTexts, items: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each position's text index and the range spanning all windows that contain it."""
        texts = np.searchsorted(words.bounds, positions, "right") - 1
        widths = self._widths[items]
        starts = np.maximum(positions - widths + 1, words.bounds[texts])
        return texts, starts, np.minimum(positions + widths, words.bounds[texts + 1])

    def _quotes(self, words: TokenizedTexts, known: np.ndarray) -> Iterator[np.ndarray]:
        """Yield sorted (item, start position) pairs for exact n-gram matches, packed into int64.

        ``known`` holds the positions of indexed words, so a match requires a contiguous run of them.
        """
        runs = run_offsets(
            known - np.arange(len(known)), parent_indices(words.bounds)[known]
        )
        long_runs = np.flatnonzero(np.diff(runs) >= self._quote)
        starts = known[runs[long_runs]]
        lengths = runs[long_runs + 1] - runs[long_runs]
        hashes = words.hashes()[concat_ranges(starts, lengths)]
        ngrams, offsets = gram_hashes(hashes, lengths_to_offsets(lengths), self._quote)
        is_match = find_term_indices(self._runs, ngrams) < len(self._runs)
        ngrams, positions = (
            ngrams[is_match],
            concat_ranges(starts, np.diff(offsets))[is_match],
        )
        first, stop = (
            np.searchsorted(self._runs, ngrams, side) for side in ("left", "right")
        )
        for match_indices, entry_indices in range_pairs(first, stop - first):
            yield np.sort(
                self._run_items[entry_indices] << 32 | positions[match_indices]
            )

    def _shared_words(
        self, words: TokenizedTexts, known: np.ndarray, codes: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield packed (item, position) pairs for rare words with enough item words nearby."""
        postings = np.append(np.sort(codes << 32 | known), len(self._terms) << 32)
        offsets = np.searchsorted(postings, np.arange(len(self._terms) + 1) << 32)
        starts = offsets[self._probes]
        n_hits = np.diff(offsets)[self._probes]
        probe_items = parent_indices(self._probe_bounds)

        for chunk in slice_by_cost(
            np.add.reduceat(n_hits, self._probe_bounds[:-1]), _HIT_BATCH_SIZE
        ):
            probes = slice(
                self._probe_bounds[chunk.start], self._probe_bounds[chunk.stop]
            )
            items = np.repeat(probe_items[probes], n_hits[probes])
            hits = np.sort(
                items << 32
                | postings[concat_ranges(starts[probes], n_hits[probes])]
                & _POSITION_MASK
            )
            yield self._with_enough_words(words, postings, hits)

    def _crowded(
        self, hits: np.ndarray, indices: np.ndarray, min_hits: np.ndarray
    ) -> np.ndarray:
        """Check whether the window starting at each selected hit has its item's ``min_hits``."""
        starts = hits[indices]
        items = starts >> 32
        last = indices + min_hits[items] - 1
        return (last < len(hits)) & (
            hits.take(last, mode="clip") - starts < self._widths[items]
        )

    def _with_enough_words(
        self, words: TokenizedTexts, postings: np.ndarray, hits: np.ndarray
    ) -> np.ndarray:
        """Drop hits with too many item words missing nearby, checking rarest first to exit early."""

        def has_terms(
            codes: np.ndarray, offsets: np.ndarray, slack: np.ndarray
        ) -> np.ndarray:
            cursor = offsets[items]
            ends = offsets[items + 1]
            active = np.arange(len(hits))
            while len(
                active := active[
                    (slack[active] >= 0)
                    & (cursor[active] + slack[active] < ends[active])
                ]
            ):
                term_key = codes[cursor[active]] << 32
                next_posting = postings[
                    np.searchsorted(postings, term_key | starts[active])
                ]
                slack[active] -= next_posting >= term_key | stops[active]
                cursor[active] += 1
            return slack >= 0

        candidates = np.flatnonzero(
            self._crowded(hits, np.arange(len(hits)), self._least_hits)
        )
        needs_answer = ~self._crowded(hits, candidates, self._least_hits_unanswered)
        hits = hits[candidates]
        items = hits >> 32
        _, starts, stops = self._around(words, items, hits & _POSITION_MASK)
        has_answer = has_terms(*self._answers, np.zeros_like(hits))
        max_misses = np.where(
            has_answer, self._spare_with_answer[items], self._spare[items]
        )
        max_misses[needs_answer & ~has_answer] = -1
        return hits[has_terms(*self._items, max_misses)]
