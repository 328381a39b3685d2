"""Token ids and decoded texts against the library itself, on whole texts."""

from __future__ import annotations

import hashlib
import os
import random

import pytest

from curalink.llm import sentence_pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def texts() -> list[str | None]:
    rng = random.Random(5)
    odd = ["", " ", "   ", "a", " a", "a  b ", "▁a ▁", "tab\tand\nline\r\n\n", "zero\0byte", "﻿ mark", "Straße ﬁ ½ 漢字かな", "\U0001F600 ☃x", "<s> </s> <0x0A>"]
    long = ["x" * 30_000, "漢字" * 9_000, " " * 5_000 + "end", "word " * 20_000]
    return odd + long + ["".join(rng.choice("abcdeinorst  ,.é\n\U0001F600▁9") for _ in range(rng.randint(1, 200))) for _ in range(300)] + [None]


def test_ids_and_texts_equal_the_library(spark):
    library = sentence_pieces.load_model(sentence_pieces.read_model(MODEL))
    given = texts() * 2
    frame = spark.createDataFrame([(i, t, "z", 0) for i, t in enumerate(given)], "doc_id long, text string, Token_Ids string, decoded int")
    encoded = sentence_pieces.with_token_ids(frame, MODEL)
    assert encoded.columns == ["doc_id", "text", "decoded", "token_ids"]
    found = sentence_pieces.with_decoded_text(encoded, MODEL).orderBy("doc_id").collect()
    assert len(found) == len(given)
    for text, row in zip(given, found):
        assert row["token_ids"] == library.encode(text or "", add_eos=True)
        assert row["decoded"] == library.decode(row["token_ids"])
    assert sentence_pieces.with_token_ids(frame.limit(0), MODEL).count() == 0


def test_a_full_table_starts_afresh(monkeypatch):
    monkeypatch.setattr(sentence_pieces, "TABLE_CHARACTERS", 20)
    table = sentence_pieces.WordTable(sentence_pieces.load_model(sentence_pieces.read_model(MODEL)))
    for text in texts():
        assert list(memoryview(table.encode(text)).cast("i")) == table.model.encode(text or "", add_eos=True)
        assert not text or table.characters <= 20 + len(text) + 1


def test_words_are_joined_only_where_no_piece_crosses_them():
    table = sentence_pieces.WordTable(sentence_pieces.load_model(sentence_pieces.read_model(MODEL)))
    assert table.separate
    table.separate = False
    assert list(memoryview(table.encode("one  two")).cast("i")) == table.model.encode("one  two", add_eos=True)
    assert not table.ids


@pytest.mark.parametrize("name", ["sf0.001"])
def test_digests_of_a_document_table(spark, data_root, name):
    library = sentence_pieces.load_model(sentence_pieces.read_model(MODEL))
    folder = os.path.join(data_root, name)
    want = {}
    for doc_id, text in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect():
        ids = library.encode(text or "", add_eos=True)
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (" ".join(map(str, ids)), library.decode(ids))]
        want[doc_id] = (len(ids), *digests)
    assert {r[0]: tuple(r)[1:] for r in sentence_pieces.token_round_trip(spark, folder).collect()} == want
