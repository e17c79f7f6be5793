"""The whole pipeline on a small corpus made up for the test, with copies, shared passages and benchmark text planted in it."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from crashlens.llm.packing import Tokenizer
from crashlens.session import scratch_folder
from test_packing_and_preferences import decoded, ranks_path


def sentences(rng, count):
    syllables = "ka lo mi tu ren sal dor fin mar ole".split()
    words = [["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(12)] for _ in range(count)]
    return [" ".join(own).capitalize() + "." for own in words]


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(17)
    good = ["\n".join(sentences(rng, 12)) for _ in range(150)]
    bad = [" ".join(f"{word.upper()}!!! $$$" for word in sentences(rng, 8)) for _ in range(75)]
    benchmark = [" ".join(sentences(rng, 4)) for _ in range(5)]
    passage = "\n".join(sentences(rng, 5))
    texts = dict(enumerate(good)) | dict(enumerate(bad, 1000))
    # Copies of one text, one of them with a word changed, and a text that begins like the benchmark.
    long = " ".join(sentences(rng, 60))
    texts |= {3000: long, 3001: long, 3002: long.replace(long.split()[300], "changed", 1)}
    texts |= {4000: f"{benchmark[0]} {sentences(rng, 1)[0]}"}
    texts |= {5000 + i: f"{passage}\n" + "\n".join(sentences(rng, 12)) for i in range(3)}
    folder = scratch_folder(spark, "corpus")
    rows = [(i, text, f"s{i % 7}", None, len(text)) for i, text in texts.items()]
    labels = [(i, int(i < 1000), 0) for i in texts if i < 2000]
    tables = {
        "documents": spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long"),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame(list(enumerate(benchmark)), "item_id long, text string"),
    }
    for name, table in tables.items():
        table.coalesce(2).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder, texts, passage


def test_sequences_hold_every_clean_document_once(spark, corpus):
    folder, texts, passage = corpus
    with open(ranks_path(), "rb") as file:
        encoding = Tokenizer(file.read()).encoding
    found = decoded(corpus_pipeline.run(spark, folder).collect(), encoding)
    clean = {i: text for i, text in texts.items() if i < 1000 or i == 3000}
    assert {i: found.get(i) for i in clean} == clean
    # The passage stays in the first of its documents alone.
    assert found[5000] == texts[5000]
    assert [found[i] for i in (5001, 5002)] == [texts[i].removeprefix(passage + "\n") for i in (5001, 5002)]
    assert set(found) == {*clean, 5000, 5001, 5002}
