"""Counts the tokens of a unigram tokenizer without producing them.

An Aho-Corasick automaton lists all vocabulary pieces inside a word; dynamic
programming over its characters keeps the best total score and the number of
pieces on that path. Words are counted once and remembered, as pieces never
cross a space.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curalink.llm.common import replace_columns
from curalink.session import ship_package
from curalink.tables import read_table

SPACE = "▁"
#: Words remembered per task; beyond that the memory starts afresh.
REMEMBERED = 500_000
#: What a character outside the vocabulary costs below the worst piece.
UNKNOWN_PENALTY = 10.0


def read_vocabulary(path: str) -> tuple[dict[str, float], float]:
    """Text pieces with their scores, and the score of an unknown character, from a
    sentencepiece model file."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    text = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    return {model.id_to_piece(i): model.get_score(i) for i in text}, min(map(model.get_score, ids)) - UNKNOWN_PENALTY


class TokenCounter:
    """Counts pieces on the best path. Among equal scores the path whose last piece
    starts first wins. A character that no single piece covers may also stand for
    its UTF-8 bytes, one token each."""

    def __init__(self, pieces: dict[str, float], unknown: float):
        self.pieces, self.unknown = pieces, unknown
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.known: dict[str, int] = {}

    def word(self, word: str) -> int:
        """Tokens of one word with its space mark."""
        found: list[list[tuple[int, float]]] = [[] for _ in range(len(word) + 1)]
        for end, match in self.automaton.iter(word):
            found[end + 1].append(match)
        best, count = [0.0] * (len(word) + 1), [0] * (len(word) + 1)
        for end in range(1, len(word) + 1):
            top, tokens = float("-inf"), 0
            for length, score in sorted(found[end], reverse=True):
                if best[end - length] + score > top:
                    top, tokens = best[end - length] + score, count[end - length] + 1
            if word[end - 1] not in self.pieces and best[end - 1] + self.unknown > top:
                top, tokens = best[end - 1] + self.unknown, count[end - 1] + len(word[end - 1].encode())
            best[end], count[end] = top, tokens
        return count[-1]

    def text(self, text: str | None) -> int:
        """Tokens of a whole text; spaces mark the start of the word after them."""
        if not text:
            return 0
        words = text.replace(SPACE, " ").split(" ")
        total = 0
        for word in words[1:] if words[0] == "" else words:
            if word not in self.known:
                if len(self.known) >= REMEMBERED:
                    self.known.clear()
                self.known[word] = self.word(SPACE + word)
            total += self.known[word]
        return total


def with_token_counts(docs: DataFrame, vocabulary: str, text_col: str = "text") -> DataFrame:
    """Adds ``n_tokens``. Null and empty texts have none. An input column of that name
    is replaced, others are kept. The driver reads the vocabulary file."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(*shared.value)
        for texts in batches:
            yield pd.Series([counter.text(t) for t in texts], dtype="int64")

    rows = docs.select(F.struct("*").alias("row"))
    return rows.select(replace_columns("row", rows, {"n_tokens": count(F.col("row").getField(text_col))}))


def document_tokens(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Every document with its number of tokens. The vocabulary file defaults to the
    32,000-piece model in the folder named by TOKENIZER_DIR."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return with_token_counts(read_table(spark, data_dir, "documents").select("doc_id", "text"), path).select("doc_id", "n_tokens")
