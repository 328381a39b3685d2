"""Removal of repeated strings against a plain search over made-up texts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from curalink.llm import repeats


def plain(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        spans, at = [], 0
        while (start := gone.find(1, at)) >= 0:
            at = gone.find(0, start)
            at = len(d) if at < 0 else at
            spans.append((start, at))
        yield len(d), spans, bytes(b for b, g in zip(d, gone) if not g)


@pytest.mark.parametrize("block_regions", [4000, 3])
def test_removed_bytes_equal_a_plain_search(spark, monkeypatch, block_regions):
    monkeypatch.setattr(repeats, "BLOCK_REGIONS", block_regions)
    rng = random.Random(block_regions)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7)))
    text = lambda n: " ".join(word() for _ in range(n))
    passages = [text(rng.randint(8, 60)) for _ in range(6)]
    texts = [None, "", "short", "x" * 500, "ab" * 90, passages[0], passages[0]]
    texts += [" ".join(rng.choice([text(rng.randint(0, 20)), rng.choice(passages), rng.choice(passages)[rng.randint(0, 40):]]) for _ in range(rng.randint(1, 5))) for _ in range(90)]
    ids = [None, None, 1, 2, 2, 3, 3, *range(10, 10 + len(texts) - 7)]
    frame = spark.createDataFrame([(i, t, "x") for i, t in zip(ids, texts)], "doc_id long, text string, spans string")
    found = repeats.without_repeats(frame, length=60, anchor=20).collect()
    got = Counter((r["doc_id"], r["n_bytes"], tuple(map(tuple, r["spans"])), bytes(r["kept"])) for r in found)
    assert got == Counter((i, n, tuple(spans), kept) for i, (n, spans, kept) in zip(ids, plain(texts, 60)))


def test_no_documents(spark):
    assert repeats.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("colliding", [False, True])
def test_suffix_order_equals_sorted_strings(monkeypatch, colliding):
    if colliding:  # every hash is equal, so only the comparison of bytes tells strings apart
        monkeypatch.setattr(repeats.RunHashes, "of", lambda self, starts, lengths: np.zeros(len(starts), np.uint64))
        monkeypatch.setattr(repeats.RunHashes, "all", lambda self, n: np.zeros(len(self.sums) - n, np.uint64))
    rng = random.Random(5)
    for length in (1, 3, 8, 20):
        data = bytes(rng.choice(b"ab") for _ in range(300))
        starts = np.array(rng.sample(range(300 - length + 1), 300 - length + 1))
        groups = np.array([rng.randint(0, 2) for _ in starts], np.uint64)
        suffixes = repeats.Suffixes(data, repeats.RunHashes(data), starts, groups, length)
        keys = [(g, data[s : s + length]) for g, s in zip(groups.tolist(), starts.tolist())]
        if not colliding:
            assert [keys[i] for i in suffixes.order()] == sorted(keys)
        assert suffixes.repeated().tolist() == [n > 1 for n in map(Counter(keys).get, keys)]
