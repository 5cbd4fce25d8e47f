"""A chat template built at the token level, so input text cannot inject turn boundaries.

Each turn has the form ``<|im_start|>role\\ntext<|im_end|>\\n``. Both markers are special tokens
that ordinary text never encodes to. Control token strings in a role or text are also escaped with
a backslash after the ``<``, so the rendered string is safe to tokenize again.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import tiktoken

from crestline.llm.arrays import lengths_to_offsets, run_offsets

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
TEXT_END = "<|endoftext|>"

_DEFAULT_RANKS = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern, applied before byte-level BPE merges.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTROL_TAIL = r"(?=\\*\|(?:im_start|im_end|endoftext)\|>)"
_CONTROL = re.compile(f"<{_CONTROL_TAIL}")
_ESCAPED_CONTROL = re.compile(rf"<\\{_CONTROL_TAIL}")

# BPE merging is quadratic in word length, so very long runs are encoded in chunks.
_OVERLONG_RUN = re.compile(r"(\S{4096}|\s{4096})")


class Segment(NamedTuple):
    """An independently encoded token span, and whether it contributes to the loss."""

    token_ids: list[int]
    learned: bool = False


def escape_control_tokens(text: str) -> str:
    """Escape control token strings. Already escaped ones get another backslash to round-trip."""
    return _CONTROL.sub(r"<\\", text)


def unescape(text: str) -> str:
    """Reverse ``escape_control_tokens``."""
    return _ESCAPED_CONTROL.sub("<", text)


@dataclass(frozen=True)
class ChatTemplate:
    """Encode and decode chat turns.

    The loss mask covers the text of turns from ``learned_roles``, and optionally their end markers.
    """

    encoding: tiktoken.Encoding
    learned_roles: Sequence[str] = ("assistant",)
    learn_turn_end: bool = False

    @classmethod
    def load(cls, ranks_file: str | None = None) -> ChatTemplate:
        """Load a byte-level BPE vocabulary, by default from the ``TOKENIZER_DIR`` directory.

        Special token ids are assigned after the highest id in the vocabulary.
        """
        path = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], _DEFAULT_RANKS)
        with open(path, "rb") as lines:
            ranks = {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, lines)
            }
        markers = enumerate((TEXT_END, TURN_START, TURN_END), max(ranks.values()) + 1)
        special_tokens = {marker: token_id for token_id, marker in markers}
        return cls(
            tiktoken.Encoding(
                "chat",
                pat_str=_SPLIT_PATTERN,
                mergeable_ranks=ranks,
                special_tokens=special_tokens,
            )
        )

    def segments(self, role: str, text: str) -> list[Segment]:
        """Encode one turn. No token spans two segments, so the loss mask aligns with them."""
        in_loss = role in self.learned_roles
        one_line_role = role.replace("\\", "\\\\").replace("\n", "\\n")
        return [
            Segment([self._reserved(TURN_START)]),
            Segment(self._encode(escape_control_tokens(one_line_role) + "\n")),
            Segment(self._encode(escape_control_tokens(text)), in_loss),
            Segment([self._reserved(TURN_END)], in_loss and self.learn_turn_end),
            Segment(self._encode("\n")),
        ]

    @staticmethod
    def splice(segments: Sequence[Segment]) -> tuple[np.ndarray, np.ndarray]:
        """Concatenate segments into token ids and a loss mask."""
        offsets = lengths_to_offsets([len(segment.token_ids) for segment in segments])
        token_ids = chain.from_iterable(segment.token_ids for segment in segments)
        in_loss = np.array([segment.learned for segment in segments], bool)
        mask_deltas = np.zeros(offsets[-1] + 1, np.int32)
        np.add.at(mask_deltas, offsets[:-1][in_loss], 1)
        np.add.at(mask_deltas, offsets[1:][in_loss], -1)
        return (
            np.fromiter(token_ids, np.int32, offsets[-1]),
            np.cumsum(mask_deltas[:-1]) > 0,
        )

    def render(self, token_ids: np.ndarray) -> str:
        """Decode token ids to text, including markers and escapes."""
        return self.encoding.decode(token_ids.tolist())

    def turns(self, token_ids: np.ndarray) -> Iterator[tuple[str, str]]:
        """Decode formatted token ids into ``(role, text)`` pairs."""
        starts = np.flatnonzero(token_ids == self._reserved(TURN_START))
        ends = np.flatnonzero(token_ids == self._reserved(TURN_END))
        for start, end in zip(starts, ends, strict=True):
            role, text = map(
                unescape, self.render(token_ids[start + 1 : end]).split("\n", 1)
            )
            yield re.sub(
                r"\\(.)", lambda match: match[1].replace("n", "\n"), role
            ), text

    def learned_texts(
        self, token_ids: np.ndarray, loss_mask: np.ndarray
    ) -> Iterator[str]:
        """Yield the unescaped text of each contiguous span selected by the loss mask."""
        offsets = run_offsets(loss_mask)
        for start, end in zip(offsets, offsets[1:]):
            if loss_mask[start]:
                yield unescape(self.render(token_ids[start:end]))

    def _reserved(self, marker: str) -> int:
        return self.encoding.encode_single_token(marker)

    def _encode(self, text: str) -> list[int]:
        encoded_chunks = map(self.encoding.encode_ordinary, _OVERLONG_RUN.split(text))
        return list(chain.from_iterable(encoded_chunks))
