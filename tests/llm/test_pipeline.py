"""Test the five pipeline stages on a small synthetic corpus: one case per stage, plus edge cases."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from crestline.sources.tables import read_table, write_table
from tests.llm.corpora import (
    generate_vocabulary,
    sample_zipf_words,
    table,
    with_clashing_columns,
)

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
CLEAN, JUNK = range(60), range(100, 130)
EXACT_COPY, SHARES_A_LINE, REWRAPPED, LEAKING, REPEATED, LONG = range(200, 206)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(12)
    vocabulary = generate_vocabulary(rng, 5000)

    def make_line(num_words=60, separator=" "):
        return separator.join(sample_zipf_words(rng, vocabulary, num_words))

    item = make_line(30)
    texts = {i: f"{make_line()}\n{make_line()}" for i in CLEAN} | {
        i: make_line(120, "### ") for i in JUNK
    }
    texts |= {
        EXACT_COPY: texts[0],
        SHARES_A_LINE: texts[1].split("\n")[0] + "\n" + make_line(),
        REWRAPPED: texts[2].replace("\n", " "),
        LEAKING: f"{make_line()} {item} {make_line()}",
        REPEATED: make_line(),
        LONG: make_line(40_000),
    }
    rows = [(i, text, "xx", f"source{i % 4}", len(text)) for i, text in texts.items()]
    rows += [rows[-2], (None, make_line(), None, None, None), (300, None, *[None] * 3)]
    labels = [(i, 1) for i in CLEAN] + [(i, 0) for i in JUNK]
    path = str(tmp_path_factory.mktemp("corpus"))
    table(spark, rows, DOCUMENT_SCHEMA).write.parquet(f"{path}/documents.parquet")
    table(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{path}/labels.parquet"
    )
    benchmark = table(spark, [(1, item)], "item_id bigint, text string")
    benchmark.write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_processes_previous_stage_output(spark, folder, tmp_path):
    docs = read_table(spark, folder, "documents")
    dropped = {}
    schema = docs.schema

    def count_ids(df):
        return Counter(row.doc_id for row in df.filter("text IS NOT NULL").collect())

    for name, stage in corpus_pipeline.STAGES[:-1]:
        output = write_table(
            stage(spark, with_clashing_columns(docs), folder), str(tmp_path / name)
        )
        assert output.schema == schema
        assert output.filter("n_chars != length(text)").isEmpty()
        dropped[name], docs = sorted(count_ids(docs) - count_ids(output)), output
    assert dropped == {
        "quality_classifier": list(JUNK),
        "line_dedup": [EXACT_COPY],
        "jaccard_join": [REWRAPPED, REPEATED],
        "decontamination": [LEAKING],
    }
    assert "\n" not in docs.filter(f"doc_id = {SHARES_A_LINE}").first().text
    mixed = corpus_pipeline.mix(spark, with_clashing_columns(docs), folder)
    assert count_ids(mixed) <= count_ids(docs) + count_ids(docs)


def test_pipeline_end_to_end(spark, folder):
    id_counts = Counter(
        row.doc_id for row in corpus_pipeline.run(spark, folder).collect()
    )
    assert max(id_counts.values()) == 2
    assert id_counts.keys().isdisjoint({*JUNK, EXACT_COPY, REWRAPPED, LEAKING, 300})
    assert {SHARES_A_LINE, REPEATED, LONG, None} <= id_counts.keys()


def test_stages_accept_an_empty_table(spark, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, table(spark, [], DOCUMENT_SCHEMA), folder).collect() == []
