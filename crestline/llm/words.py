"""Word tokenization and corpus-wide word counts.

A word is a lowercased sequence of letters, marks and digits. In scripts written without spaces,
each character is treated as a word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crestline.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    mix64,
    value_counts_within,
)
from crestline.llm.batches import rebatch_by_text_size

_SPACE = ord(" ")
_ASCII_DELIMITER_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _SPACE for byte in range(256)
)
_UNICODE_DELIMITER_PATTERN = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])|[^\pL\pM\pN\x00-\x7f]"
)
_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def hash_words(words: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    data, offsets = _concat_texts(words)
    return _hash_spans(data, offsets[:-1], np.diff(offsets) - 1)


def find_term_indices(terms: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the index of each hash in the sorted ``terms``, or ``len(terms)`` if it is absent.

    Hashes are uniformly distributed, so their leading bits resolve most without a binary search.
    """
    bits = max(min(16 * len(terms), len(hashes)).bit_length(), 1)
    shift = np.uint64(64 - bits)
    padded = np.append(terms, ~np.uint64(0))
    offsets = lengths_to_offsets(
        np.bincount((terms >> shift).view(np.int64), minlength=1 << bits)
    )
    indices = offsets[(hashes >> shift).view(np.int64)]
    unresolved = np.flatnonzero(padded[indices] < hashes)
    indices[unresolved] = np.searchsorted(terms, hashes[unresolved])
    return np.where(padded[indices] == hashes, indices, len(terms))


class TokenizedTexts:
    """Tokenized non-null texts, represented as word hashes or vocabulary indices (``codes``).

    The vocabulary is built lazily because it adds over 50% to the cost of hashing.
    """

    def __init__(self, texts: pa.Array) -> None:
        delimited = pc.replace_substring_regex(
            texts, _UNICODE_DELIMITER_PATTERN, r" \1 "
        )
        data, offsets = _concat_texts(pc.utf8_lower(delimited))
        self._data = data.translate(_ASCII_DELIMITER_TABLE)
        in_word = np.frombuffer(self._data, np.uint8) != _SPACE
        edges = np.flatnonzero(np.diff(in_word, prepend=False))
        self._starts = edges[::2].copy()
        self._lengths = edges[1::2] - edges[::2]

        self._hashes = _hash_spans(self._data, self._starts, self._lengths)
        self.bounds = np.searchsorted(self._starts, offsets)

    @cached_property
    def _coded(self) -> pa.DictionaryArray:
        return pa.array(self._hashes).dictionary_encode()

    @property
    def codes(self) -> np.ndarray:
        """The vocabulary index of every word across all texts."""
        return self._coded.indices.to_numpy()

    @property
    def vocabulary_hashes(self) -> np.ndarray:
        """The hashes of the distinct words."""
        return self._coded.dictionary.to_numpy()

    @cached_property
    def vocabulary(self) -> pa.Array:
        """The distinct words as strings."""
        positions = np.empty(len(self.vocabulary_hashes), np.int64)
        positions[self.codes] = np.arange(len(self.codes))
        starts = self._starts[positions]
        lengths = self._lengths[positions]
        word_bytes = np.frombuffer(self._data, np.uint8)[concat_ranges(starts, lengths)]
        offsets = pa.py_buffer(lengths_to_offsets(lengths).astype(np.int32))
        return pa.StringArray.from_buffers(
            len(positions), offsets, pa.py_buffer(word_bytes)
        )

    def hashes(self) -> np.ndarray:
        """Return the hash of every word across all texts."""
        return self._hashes


@dataclass(frozen=True)
class WordCounts:
    """The number of corpus units that contain each word, out of ``units`` in total.

    The hash table has a fixed number of slots regardless of vocabulary size, so it can be
    broadcast. Words that collide in a slot share one count.
    """

    slots: np.ndarray
    units: int

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """Look up the counts for the given word hashes."""
        return self.slots[_slot_indices(hashes, len(self.slots))]


def count_words(
    texts: DataFrame,
    num_slots: int,
    offsets_fn: Callable[[TokenizedTexts], np.ndarray] | None = None,
) -> WordCounts:
    """Count words in the ``text`` column. Each word is a unit unless ``offsets_fn`` groups them."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra slot holds the total number of units.
        counts = np.zeros(num_slots + 1, np.int64)
        for batch in rebatch_by_text_size(batches):
            words = TokenizedTexts(batch["text"])
            hashes = words.hashes()
            num_units = words.bounds[-1]
            if offsets_fn:
                offsets = offsets_fn(words)
                hashes = value_counts_within(hashes, offsets)[1]
                num_units = len(offsets) - 1
            np.add.at(counts, _slot_indices(hashes, num_slots), 1)
            counts[num_slots] += num_units
        used_slots = np.flatnonzero(counts)
        yield pa.record_batch(
            {"slot": used_slots.astype(np.int32), "units": counts[used_slots]}
        )

    totals = (
        texts.select("text")
        .mapInArrow(count_partition, "slot int, units bigint")
        .groupBy("slot")
        .agg(F.sum("units").alias("units"))
        .toArrow()
    )
    counts = np.zeros(num_slots + 1, np.int64)
    counts[totals["slot"].to_numpy()] = totals["units"].to_numpy()
    return WordCounts(counts[:num_slots].astype(np.float32), int(counts[num_slots]))


def _slot_indices(hashes: np.ndarray, num_slots: int) -> np.ndarray:
    """Compute ``hashes % num_slots`` using floor division, which is much faster in NumPy."""
    return (hashes - hashes // np.uint64(num_slots) * np.uint64(num_slots)).view(
        np.int64
    )


def _concat_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate the texts, each followed by a space, and return the bytes and offsets."""
    encoded = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return b" ".join([*encoded, b""]), lengths_to_offsets(
        pc.binary_length(texts).to_numpy() + 1
    )


def _hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash byte spans in 8-byte chunks. Most words fit in a single chunk."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)

    def read_chunks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        return uint64_view[positions] & _BYTE_MASKS.take(remaining_bytes, mode="clip")

    hashes = read_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    num_extra = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, num_extra)
    byte_offsets = 8 * concat_ranges(1, num_extra)
    chunks = read_chunks(
        starts[span_ids] + byte_offsets, lengths[span_ids] - byte_offsets
    )
    chunk_hashes = mix64(chunks + mix64(byte_offsets.view(np.uint64)))
    hashes[long_spans] += np.add.reduceat(
        chunk_hashes, lengths_to_offsets(num_extra)[:-1]
    )
    return mix64(hashes)
