"""Tests for URL rules and the trained URL classifier. All URLs are synthetic."""

import random
import re

import pytest

from crestline.llm.urls import ALLOW, BLOCK, UrlRule, classify_urls, train_url_model
from tests.llm.corpora import generate_vocabulary, table, with_clashing_columns
from tests.support import get_physical_plan

LABELLED_URL_SCHEMA = "url string, blocked boolean"
RULES = [
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "b.net", "/xy"),
    UrlRule(ALLOW, "a.b.net", "/"),
    UrlRule(ALLOW, "tie.test"),
    UrlRule(BLOCK, "tie.test"),
]


def test_parsing_and_rules_on_edge_case_rows(spark):
    long_path = "/" + "é1" * 100_000
    expected = [
        (
            "HTTP://M.Example.ORG/es/A?q=/x#f",
            "m.example.org",
            "/es/A",
            "example.org/es/",
            BLOCK,
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", ALLOW),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", ALLOW),
        ("http://example.org?to=http://x/", "example.org", "", None, ALLOW),
        ("http://Éa.org:80/\n", "Éa.org:80", "/\n", None, ALLOW),
        ("x://a.b.net/xy", "a.b.net", "/xy", "a.b.net/", ALLOW),
        ("x://tie.test", "tie.test", "", "tie.test", BLOCK),
        ("x://tie.test", "tie.test", "", "tie.test", BLOCK),
        (f"x://org{long_path}", "org", long_path, "org/", ALLOW),
        ("example.org/es/", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    model = train_url_model(
        table(spark, [(None, True), ("x://y", None)], LABELLED_URL_SCHEMA)
    )
    pages = with_clashing_columns(
        table(spark, [row[:1] for row in expected], "url string")
    )
    classified_df = classify_urls(pages, model, RULES)
    assert (
        classified_df.select("url", "host", "path", "rule", "verdict").collect()
        == expected
    )
    assert {row.block_score for row in classified_df.collect()} == {0.5}
    assert classify_urls(table(spark, [], "url string"), model).collect() == []


def test_model_classifies_unseen_hosts_and_rules_take_precedence(spark):
    rng = random.Random(8)

    def make_example(name):
        spam_word = rng.choice(["casino", "pills", "", "", ""])
        urls = [
            f"https://{name}{spam_word}.test/{rng.randrange(99)}",
            f"http://{name}.test/{spam_word}",
        ]
        return rng.choice(urls), bool(spam_word)

    rows = list(map(make_example, generate_vocabulary(rng, 600)))
    model = train_url_model(
        table(spark, rows[:400], LABELLED_URL_SCHEMA), max_examples=300
    )
    held_out = table(spark, rows[400:], LABELLED_URL_SCHEMA)
    classified_df = classify_urls(held_out, model)
    assert (
        sum((row.verdict == BLOCK) == row.blocked for row in classified_df.collect())
        >= 196
    )
    assert not re.search("EvalPython|Arrow|Exchange", get_physical_plan(classified_df))
    overridden_df = classify_urls(held_out, model, [UrlRule(ALLOW, "test")])
    assert {row.verdict for row in overridden_df.collect()} == {ALLOW}


def test_rule_rejects_unknown_verdict():
    with pytest.raises(ValueError):
        UrlRule("maybe", "org")
