"""Test language identification against a per-word reference model and on held-out documents."""

import math
import random
from collections import Counter, defaultdict

import pytest

from crestline.llm import queries
from crestline.llm.language import identify_languages, train_language_model
from crestline.sources.tables import read_table
from tests.llm.corpora import (
    generate_vocabulary,
    sample_zipf_words,
    table,
    with_clashing_columns,
    tokenize,
)

LABELLED_DOC_SCHEMA = "doc_id bigint, text string, lang string"

# Synthetic languages with overlapping alphabets.
ALPHABETS = {"aa": "abcdefé", "bb": "cdefghß", "cc": "aceghij"}


def features(word, order):
    if order == 0:
        return [word]
    padded = f" {word} " if order > 1 else word
    return [padded[start : start + order] for start in range(len(padded) - order + 1)]


def build_reference_predictor(rows, max_entries):
    counts = defaultdict(Counter)
    for _, text, lang in rows:
        for word in tokenize(text):
            for order in range(5):
                counts[lang, order].update(features(word, order))
    freqs = sorted(
        (n / x.total() for x in counts.values() for n in x.values()), reverse=True
    )
    cutoff = freqs[max_entries] if len(freqs) > max_entries else freqs[-1] / 2
    weights = defaultdict(Counter)
    for (lang, order), counter in counts.items():
        for feature, count in counter.items():
            if (weight := math.log(count / counter.total() / cutoff)) > 0:
                weights[order, feature][lang] = weight

    def score_word(word, lang):
        for order in (0, 4, 3, 2, 1):
            if scores := [
                weights[order, x][lang]
                for x in features(word, order)
                if weights[order, x]
            ]:
                return sum(scores) / len(scores)
        return 0

    def predict(text):
        words = tokenize(text)
        means = {
            lang: sum(score_word(x, lang) for x in words) / len(words)
            for lang in ALPHABETS
        }
        best_lang = max(means, key=means.get)
        return best_lang, 1 / sum(
            math.exp(mean - means[best_lang]) for mean in means.values()
        )

    return predict


@pytest.mark.parametrize("max_entries", [6000, 1000])
def test_backoff_matches_reference_predictor(spark, max_entries):
    rng = random.Random(7)
    vocabularies = {
        lang: generate_vocabulary(rng, 200, letters)
        for lang, letters in ALPHABETS.items()
    }
    rows = [
        (0, " ".join(sample_zipf_words(rng, vocabularies[x], 90)), x)
        for x in list(ALPHABETS) * 8
    ]
    model = train_language_model(
        table(spark, rows, LABELLED_DOC_SCHEMA), max_entries=max_entries
    )
    assert len(model.features) <= max_entries

    mixed_words = (
        generate_vocabulary(rng, 300, "abcdefghijéßz")
        + vocabularies["aa"]
        + vocabularies["bb"]
    )
    texts = [" ".join(rng.sample(mixed_words, rng.randint(2, 4))) for _ in range(200)]
    predict = build_reference_predictor(rows, max_entries)
    for row in identify_languages(table(spark, enumerate(texts)), model).collect():
        lang, score = predict(row.text)
        assert (row.lang_pred, row.score) == (lang, pytest.approx(score, abs=1e-5))


def test_keeps_rare_words_within_max_entries(spark):
    rows = [(1, "abab " * 1000, "aa"), (2, "xyz " * 1000 + "aba", "bb")]
    entries = {
        (lang, order, feature)
        for _, text, lang in rows
        for word in set(tokenize(text))
        for order in range(5)
        for feature in features(word, order)
    }
    model = train_language_model(
        table(spark, rows, LABELLED_DOC_SCHEMA), max_entries=len(entries)
    )
    assert len(model.features) == len(entries)
    assert (
        identify_languages(table(spark, [(1, "aba")]), model).first().lang_pred == "bb"
    )


def test_edge_case_rows(spark):
    train_rows = [
        (1, "abc abd", "zz"),
        (1, "abc", "zz"),
        (2, "xyz", "bb"),
        (3, "abc " * 9, None),
    ]
    model = train_language_model(
        table(
            spark, [*train_rows, (4, None, "cc"), (5, "1", "dd")], LABELLED_DOC_SCHEMA
        )
    )
    texts = [None, "", "12 ?! \u0301", "ЖЖ", "abc", "abc"]
    texts += ["abc " * 999 + "xyz " * 200_000, "x" * 10**5]
    docs = with_clashing_columns(table(spark, [(None, text) for text in texts]))
    rows = identify_languages(docs, model).collect()
    assert [row.lang_pred for row in rows] == ["und"] * 3 + ["zz"] * 3 + ["bb"] * 2
    assert [row.score for row in rows[:4]] == [0, 0, 0, 0.5]


def test_empty_tables(spark):
    model = train_language_model(table(spark, [], LABELLED_DOC_SCHEMA))
    assert identify_languages(table(spark, [(1, "word")]), model).first()[2:] == (
        "und",
        0,
    )
    assert identify_languages(table(spark, []), model).collect() == []


def test_held_out_accuracy(spark, medium_tables):
    docs = read_table(spark, medium_tables, "documents")
    rows = queries.language_id(spark, medium_tables).join(docs, "doc_id").collect()
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert len(rows) == docs.count()
    assert sum(is_correct) >= 0.98 * len(is_correct) > 0
