"""What each stage of the corpus pipeline does to a small corpus. All texts are made up."""

from __future__ import annotations

import contextlib
import io
import random

import pytest

import corpus_pipeline

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, score double, "
          "predicted string")


_LETTERS = random.Random(7)
WORDS = ["".join(_LETTERS.choices("aeioulmnrst", k=_LETTERS.randrange(2, 8))) for _ in range(300)]


def _words(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder with a few planted problems, and what should be left of its documents."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    shared, item = _words(900, 60), _words(901, 30)
    texts = {k: _words(k, 80) for k in range(300)}
    toxic = set(range(0, 300, 3))
    for k in toxic:
        texts[k] += " grobzik wuxfop"
    texts[301] = texts[1]  # a copy
    texts[302], texts[304] = f"{_words(302, 80)} {shared}", f"{_words(304, 80)} {shared}"
    texts[305] = f"{_words(305, 80)} {item} {_words(306, 80)}"
    texts[307] = None
    rows = [(k, t, "en", "web", len(t or ""), 42.0, "mine") for k, t in texts.items()]
    rows.append(rows[2])  # landed twice
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, int(k in toxic)) for k in range(300)],
                          "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    return folder, texts, toxic, shared


def test_stages_in_turn(spark, corpus):
    folder, texts, toxic, shared = corpus
    stages = dict(corpus_pipeline.STAGES)
    table = spark.read.parquet(f"{folder}/documents.parquet")
    columns = table.columns

    clean = stages["toxicity"](spark, table, folder)
    ids = [r["doc_id"] for r in clean.select("doc_id").collect()]
    assert clean.columns == columns and not toxic & set(ids)
    assert {1, 2, 5, 301, 302, 304, 305, 307} <= set(ids)
    assert len(set(ids)) >= len(texts) - len(toxic) - 6 and ids.count(2) == 2
    assert {tuple(r) for r in clean.select("score", "predicted").collect()} == {(42.0, "mine")}

    single = stages["near duplicates"](spark, clean, folder)
    left = [r["doc_id"] for r in single.collect()]
    assert single.columns == columns and len(left) == len(set(left))
    assert set(ids) - set(left) == {301}

    cut = stages["repeated passages"](spark, single, folder)
    found = {r["doc_id"]: r for r in cut.collect()}
    assert cut.columns == columns and set(found) == set(left)
    assert shared in found[302]["text"] and shared not in found[304]["text"]
    assert found[304]["n_chars"] == len(found[304]["text"]) and found[5]["text"] == texts[5]

    honest = stages["decontamination"](spark, cut, folder)
    assert set(found) - {r["doc_id"] for r in honest.collect()} == {305}

    packed = stages["packing"](spark, honest, folder).collect()
    assert {r["doc_id"] for r in packed} == set(found) - {305}


def test_a_document_that_landed_twice_survives_each_stage(spark, corpus):
    folder, texts, *_ = corpus
    rows = [(1, texts[1], "en", "web", 1, 1.0, ""), (1, texts[1], "en", "web", 1, 1.0, ""),
            (2, texts[2], "en", "web", 1, 1.0, "")]
    twice = spark.createDataFrame(rows, SCHEMA)
    for name in ("near duplicates", "repeated passages"):
        left = dict(corpus_pipeline.STAGES)[name](spark, twice, folder).collect()
        assert sorted((r["doc_id"], r["text"]) for r in left) == [(1, texts[1]), (2, texts[2])]


def test_empty_tables(spark, corpus, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{corpus[0]}/{name}.parquet").limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_cutting_repeats_needs_one_python_worker_a_task(spark):
    documents = spark.createDataFrame([(1, "é" * 200, 200)], "doc_id long, text string, n_chars int")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        corpus_pipeline.cut_repeats(spark, documents, "").explain()
    assert "MapInArrow" in out.getvalue() and "ArrowEvalPython" not in out.getvalue()
