"""URL filtering for crawls: apply explicit rules first, then fall back to a trained model.

The model is a logistic regression on hashed character n-grams of the host and path. Classification
uses only built-in Spark functions and requires no shuffle.
"""

from __future__ import annotations

import json
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crestline.llm.documents import valid_utf8_text, with_struct_fields
from crestline.llm.expressions import let

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_NGRAM_SIZES = (3, 4, 5)
_STEPS, _MOMENTUM = 400, 0.95


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, matching on the prefix ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        in_domain = F.concat(F.lit("."), host).endswith(f".{self.host.lower()}")
        return in_domain & path.startswith(self.path)


@dataclass(frozen=True, eq=False)
class UrlModel:
    """A model with one weight per hash bucket, so its size is independent of the training data."""

    weights: np.ndarray
    bias: float

    def block_score(self, host: Column, path: Column) -> Column:
        """Return the probability that a URL should be blocked."""
        # Spark constant-folds this into a single array literal during query planning.
        weights = F.from_json(
            F.lit(json.dumps(self.weights.round(5).tolist())), "array<double>"
        )

        def compute_logit(buckets: Column) -> Column:
            total = F.aggregate(
                buckets, F.lit(0.0), lambda acc, bucket: acc + weights[bucket]
            )
            return self.bias + total / F.sqrt(F.greatest(F.size(buckets), F.lit(1)))

        return 1 / (
            1
            + F.exp(-let(_ngram_buckets(host, path, len(self.weights)), compute_logit))
        )


def train_url_model(
    labels: DataFrame,
    num_buckets: int = 1 << 16,
    max_examples: int = 50_000,
    l2: float = 1e-4,
) -> UrlModel:
    """Train a URL classifier on up to ``max_examples`` rows of ``url`` and ``blocked``.

    Examples are sampled deterministically by URL hash. Rows with a null in either column are
    dropped, and the rest are deduplicated. With no examples, every URL scores 0.5.
    """
    examples = (
        labels.select("url", F.col("blocked").cast("boolean"))
        .dropna()
        .distinct()
        .orderBy(F.xxhash64("url"), "url", "blocked")
        .limit(max_examples)
        .select(
            _ngram_buckets(*_host_and_path(), num_buckets).alias("buckets"), "blocked"
        )
        .collect()
    )
    if not examples:
        return UrlModel(np.zeros(num_buckets), 0.0)
    lengths = np.array([len(example.buckets) for example in examples])
    rows = np.repeat(np.arange(len(examples)), lengths + 1)
    # Model the bias as the weight of an extra bucket present in every example.
    columns = np.concatenate([[*example.buckets, num_buckets] for example in examples])
    values = np.where(columns == num_buckets, 1.0, np.maximum(lengths, 1)[rows] ** -0.5)
    targets = np.array([example.blocked for example in examples], float)

    weights = np.zeros(num_buckets + 1)
    velocity = np.zeros(num_buckets + 1)
    for _ in range(_STEPS):
        errors = (
            1 / (1 + np.exp(-np.bincount(rows, weights[columns] * values))) - targets
        )
        gradient = np.bincount(columns, errors[rows] * values, num_buckets + 1) / len(
            examples
        )
        velocity = _MOMENTUM * velocity - 2 * (gradient + l2 * weights)
        weights += velocity
    return UrlModel(weights[:-1], float(weights[-1]))


def classify_urls(
    pages: DataFrame, model: UrlModel, rules: Sequence[UrlRule] = ()
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` for each ``url``.

    The host follows the first ``://`` and is ASCII-lowercased; the path excludes any query or
    fragment. The longest matching rule takes precedence. Ties go to the longer host, then to block
    rules. If no rule matches, ``rule`` is null and the URL is blocked when its score exceeds 0.5.

    Null URLs and URLs without ``://`` get an empty host and path. Long URLs are not truncated. Each
    row is classified by its URL alone, and existing columns with these five names are overwritten.
    """
    host, path = _host_and_path()
    parsed = with_struct_fields(pages, F.struct(host.alias("host"), path.alias("path")))
    host, path = F.col("host"), F.col("path")
    ordered = sorted(
        rules, key=lambda rule: (len(rule.name), len(rule.host), rule.verdict)
    )

    def get_best_rule_field(field: str) -> Column:
        values = (
            F.when(rule.fits(host, path), getattr(rule, field))
            for rule in ordered[::-1]
        )
        return F.coalesce(*values, F.lit(None).cast("string"))

    scored = parsed.withColumns(
        {
            "rule": get_best_rule_field("name"),
            "verdict": get_best_rule_field("verdict"),
            "block_score": model.block_score(host, path),
        }
    )
    model_verdict = F.when(F.col("block_score") > 0.5, BLOCK).otherwise(ALLOW)
    return scored.withColumn("verdict", F.coalesce("verdict", model_verdict))


def _host_and_path() -> tuple[Column, Column]:
    host, path = (
        F.regexp_extract(valid_utf8_text("url"), _HOST_AND_PATH, i) for i in (1, 2)
    )
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def _ngram_buckets(host: Column, path: Column, num_buckets: int) -> Column:
    """Return the distinct hash buckets of a URL's n-grams, hashing host and path separately."""

    def hash_ngrams(name: str, part: Column) -> Column:
        padded = F.concat(
            F.lit("^"), F.regexp_replace(F.lower(part), "[0-9]+", "0"), F.lit("$")
        )
        ngrams = (
            F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{n}}}))."))
            for n in _NGRAM_SIZES
        )
        return F.transform(
            F.concat(*ngrams),
            lambda x: F.pmod(F.hash(F.lit(name), x), F.lit(num_buckets)),
        )

    return F.array_distinct(
        F.concat(hash_ngrams("host", host), hash_ngrams("path", path))
    )
