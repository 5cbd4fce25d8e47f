"""Small synthetic test corpora and reference implementations of the text processing rules."""

from __future__ import annotations

import random
from collections.abc import Iterable

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOC_SCHEMA = "doc_id bigint, text string"

# Names that the operators use for output and intermediate columns.
_CLASHING_COLUMNS = (
    "doc_key digest size place line node salt block count rank serial origin score SPANS "
    "_found _FOUND_ kept taken part host verdict lines_removed contaminated"
).split()


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOC_SCHEMA
) -> DataFrame:
    """Create a three-partition DataFrame, cached in the JVM so plans show only the operator."""
    return spark.createDataFrame(list(rows), schema).coalesce(3).cache()


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names or types could break an operator."""
    extra_cols = {name: F.lit("extra") for name in _CLASHING_COLUMNS}
    return df.withColumns(
        {**extra_cols, "a.b": F.lit(1), "tags": F.create_map(F.lit(1), F.lit(2))}
    )


def generate_vocabulary(
    rng: random.Random, size: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    """Generate ``size`` distinct random words."""
    words: dict[str, None] = {}
    while len(words) < size:
        words["".join(rng.choices(alphabet, k=rng.randint(2, 8)))] = None
    return list(words)


def sample_zipf_words(
    rng: random.Random, vocabulary: list[str], length: int
) -> list[str]:
    """Sample words from the vocabulary with a Zipf distribution."""
    return rng.choices(
        vocabulary, [1 / (rank + 2) for rank in range(len(vocabulary))], k=length
    )


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int, vocabulary: list[str]
) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    edited = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(edited) + 1)
        edited[index : index + rng.randint(0, 1)] = rng.sample(
            vocabulary, rng.randint(0, 1)
        )
    return edited


def tokenize(text: str | None) -> list[str]:
    """Split text into lowercase words, assuming a space-delimited script."""
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


def is_similar(left: set, right: set, threshold: float) -> bool:
    """Return whether the Jaccard similarity of two non-empty sets is at least ``threshold``."""
    return len(left & right) / len(left | right) >= threshold - 1e-12
