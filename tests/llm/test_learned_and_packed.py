"""Quality scores, token counts and packing on small texts made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter

from pyspark.sql import functions as F

from curalink.llm import packing, quality, token_counts


def test_quality_separates_held_out_texts(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{small_dir}/labels.parquet").select("doc_id", "quality")
    found = quality.document_quality(spark, small_dir).filter("held_out").join(labels, "doc_id").collect()
    assert sum(r["predicted"] == r["quality"] for r in found) >= 0.9 * len(found) > 0
    assert quality.document_quality(spark, small_dir).count() == docs.count()


def test_quality_of_odd_rows(spark):
    rows = [(1, "good words here", 1), (2, "x x x x x x", 0), (3, None, 0), (None, "lost", 1), (4, "", None)] * 2
    frame = spark.createDataFrame(rows, "doc_id long, text string, Score int")
    labels = frame.select("doc_id", F.col("Score").alias("quality"))
    scored = quality.with_quality(frame, quality.fit(frame, labels))
    assert scored.columns == ["doc_id", "text", "score"]
    assert all(0 <= r["score"] <= 1 for r in scored.collect()) and scored.count() == len(rows)
    empty = quality.fit(frame.limit(0), labels.limit(0))
    assert {r["score"] for r in quality.with_quality(frame, empty).collect()} == {0.5}


def test_token_counts_equal_the_tokenizer(spark):
    from tokenizers import Tokenizer, decoders, models, pre_tokenizers

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pieces, unknown = token_counts.read_vocabulary(path)
    vocabulary = [("<unk>", unknown + token_counts.UNKNOWN_PENALTY), *((f"<0x{i:02X}>", 0.0) for i in range(256)), *pieces.items()]
    exact = Tokenizer(models.Unigram(vocabulary, 0, True))
    exact.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always", split=True)
    exact.decoder = decoders.Metaspace()
    rng = random.Random(1)
    texts = ["", "a", " a", "  two  spaces ", "line\nbreak\ttab", "\U0001F600 ☃x", "Straße élève ñandú", "aaaaaaaaaaaaaaaaaaaaa", "x" * 5000, "▁mark▁ed"]
    texts += ["".join(rng.choice("abcdeinorst  ,.é\n\U0001F600") for _ in range(rng.randint(1, 120))) for _ in range(300)]
    frame = spark.createDataFrame([(i, t, 0) for i, t in enumerate([*texts, None])], "doc_id long, text string, N_Tokens int")
    found = token_counts.with_token_counts(frame, path)
    assert found.columns == ["doc_id", "text", "n_tokens"]
    got = [r["n_tokens"] for r in found.orderBy("doc_id").collect()]
    assert got == [len(exact.encode(t, add_special_tokens=False).ids) if t else 0 for t in texts] + [0]
    assert token_counts.with_token_counts(frame.limit(0), path).count() == 0


def test_best_fit_takes_the_tightest_compatible_sequence():
    rng = random.Random(3)
    items = sorted(((rng.randint(0, 50), 1 << rng.randint(0, 4), rng.choice([0, 0, 1, 2])) for _ in range(400)), reverse=True)
    bins: list[list[int]] = []
    for i, (length, source, cluster) in enumerate(items):  # plain search over all sequences
        rooms = [
            (50 - sum(items[m][0] for m in b), n) for n, b in enumerate(bins)
            if not any(items[m][1] & source or items[m][2] & cluster for m in b)
        ]
        fits = [r for r in rooms if r[0] >= length]
        if fits:
            tightest = min(r[0] for r in fits)
        found = packing.best_fit(items[: i + 1], 50)
        place = next(n for n, b in enumerate(found) if i in b)
        if fits:
            assert 50 - sum(items[m][0] for m in found[place]) == tightest - length
        else:
            assert found[place] == [i]
        bins = found


def test_packing_keeps_every_byte_and_no_conflicts(spark):
    rng = random.Random(4)
    rows = [(i, "é" * rng.randint(0, 3000) if i % 9 else "copy", rng.choice(["hot", "hot", "a", None]), "z") for i in range(300)]
    rows += [(1000, "y" * 30_000, "a", "z"), (None, None, "a", "z"), (5, "copy", "b", "z")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, length string")
    packed = packing.pack_documents(frame).collect()
    assert len({r["sequence_id"] for r in packed}) == len(packed)
    parts = Counter()
    text_of = {r[0]: r for r in rows}
    for r in packed:
        assert sum(r["lengths"]) == r["used"] <= packing.CAPACITY
        sources = [text_of[d][2] for d in r["doc_ids"] if d not in (5, None) and text_of[d][2]]
        assert len(sources) == len(set(sources))
        assert sum(text_of[d][1] == "copy" for d in r["doc_ids"] if d is not None) <= 1
        for doc, length in zip(r["doc_ids"], r["lengths"]):
            parts[doc] += length
    wanted = Counter()
    for doc, text, *_ in rows:
        wanted[doc] += len(text.encode()) + 1 if text is not None else 0
    assert parts == wanted
    assert packing.pack_documents(frame.limit(0)).count() == 0


def test_near_copies_never_share_a_sequence(spark):
    rng = random.Random(6)
    base = [f"w{rng.randint(0, 10**6)}" for _ in range(60)]
    # Made-up near copies: each has another last word. Ids are null or shared.
    rows = [(i // 2 if i % 3 else None, " ".join([*base[:-1], f"end{i}"]), f"copy{i}") for i in range(12)]
    rows += [(100 + i, " ".join(f"u{rng.randint(0, 10**6)}" for _ in range(60)), f"other{i}") for i in range(12)]
    rows += [(200, " ", "blank1"), (201, " ", "blank2"), (202, None, "none")]
    packed = packing.pack_near_copies_apart(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    copies = {r[0] for r in rows[:12]}
    assert sorted((sum(d in copies for d in r["doc_ids"]) for r in packed), reverse=True) == [1] * 12
    assert all(not {200, 201} <= set(r["doc_ids"]) for r in packed)
    assert sum(r["used"] for r in packed) == sum(len(t.encode()) + 1 for _, t, _ in rows if t is not None)
