"""Each stage of the corpus pipeline, and all of them, on documents made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 8))) for _ in range(words))


@pytest.fixture
def corpus(spark, tmp_path):
    """Good prose and junk with labels, and a benchmark of two passages."""
    rng = random.Random(11)
    good = {i: sentence(rng, 60) for i in range(150)}
    junk = {i: " ".join(rng.choices(["BUY!!!", "$$$", "NOW!", "W1N"], k=60)) for i in range(200, 350)}
    passages = [sentence(rng, 30), sentence(rng, 25)]
    rows = [(i, text, "en", f"s{i % 7}", len(text)) for i, text in {**good, **junk}.items()]
    labels = [(i, int(i < 200), 0) for i in [*good, *junk]]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame(list(enumerate(passages)), "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path), good, junk, passages


def saved(spark, folder: str, name: str, rows: list, columns: str = COLUMNS):
    """Stages read what the stage before them saved."""
    spark.createDataFrame(rows, columns).write.parquet(f"{folder}/{name}")
    return spark.read.parquet(f"{folder}/{name}")


def test_quality_stage_keeps_good_documents(spark, corpus):
    folder, good, junk, _ = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.keep_good_quality(spark, docs, folder)
    assert kept.schema == docs.schema
    assert {r["doc_id"] for r in kept.collect()} == set(good)


def test_one_document_of_each_group_stays_whatever_the_ids(spark, corpus):
    folder, good, _, _ = corpus
    a, b, c = good[0], good[1], good[2]
    near = a.replace(a.split()[30], "changed")
    given = [(5, a), (None, a), (None, near), (5, b), (7, near), (9, c), (9, c), (None, None), (None, ""), (8, None), (5, b)]
    docs = saved(spark, folder, "copies", [(i, t, None, "x", 1, 2) for i, t in given], COLUMNS + ", row int")
    kept = corpus_pipeline.drop_near_copies(spark, docs, folder)
    assert kept.columns == docs.columns
    texts = [r["text"] for r in kept.collect()]
    assert sorted(t for t in texts if t and t not in (a, near)) == sorted([b, c])
    assert sum(t in (a, near) for t in texts) == 1 and sum(not t for t in texts) == 3


def test_benchmark_passages_and_secrets(spark, corpus):
    folder, good, _, passages = corpus
    secret = "password = " + "Zx9" * 5  # made up
    rows = [(1, good[3]), (2, good[4] + " " + passages[0]), (None, passages[1]), (4, None), (5, f"{good[5]} {secret} end"), (5, "")]
    docs = saved(spark, folder, "leaks", [(i, t, "en", None, len(t or "")) for i, t in rows])
    clean = corpus_pipeline.drop_benchmark_passages(spark, docs, folder)
    assert clean.schema == docs.schema
    assert sorted(r["text"] or "" for r in clean.collect()) == sorted([good[3], "", "", rows[4][1]])
    masked = {r["text"]: r["n_chars"] for r in corpus_pipeline.mask_secrets(spark, docs, folder).collect()}
    assert all("Zx9" not in (t or "") and n == len(t or "") for t, n in masked.items()) and good[3] in masked
    assert any(t and t.startswith(good[5]) and t.endswith(" end") for t in masked)


def test_whole_pipeline(spark, corpus):
    folder, good, junk, passages = corpus
    extra = [(1000, good[7], "en", "copy", 1), (1001, f"{good[8][:40]} {passages[0]}", "en", "leak", 1)]
    spark.createDataFrame(extra, COLUMNS).write.mode("append").parquet(f"{folder}/documents.parquet")
    packed = [i for r in corpus_pipeline.run(spark, folder).collect() for i in r["doc_ids"]]
    assert len(packed) == len(set(packed))
    assert set(packed) - {7, 1000} == set(good) - {7} and len({7, 1000} & set(packed)) == 1


def test_no_documents(spark, corpus):
    folder = corpus[0]
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
