"""Encodes texts to the token ids of a sentencepiece model, and back.

Where no piece of the vocabulary crosses the mark that stands for a space, a
text's tokens are those of its marked words, one after the other. Each task then
keeps a table of the distinct marked words that it has met: the library segments
every one of them once, and a text's ids are joined from the table by position.
A table for the whole corpus would need a shuffle of every word in it, and saves
no more than what tasks segment twice.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curalink.llm.common import replace_columns
from curalink.session import ship_package
from curalink.tables import read_table

SPACE = "▁"
#: Characters of words that a task's table holds at most between two texts.
TABLE_CHARACTERS = 1 << 21


def load_model(content: bytes):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=content)


def words_are_separate(model) -> bool:
    """Whether a text's tokens are those of its marked words: spaces are kept one by
    one, characters stay as they are, and no piece goes on past the end of a word."""
    probe = " ﬁ  ½ "
    kept = model.decode(model.encode(probe)) == probe
    return kept and not any(SPACE in model.id_to_piece(i).lstrip(SPACE) for i in range(model.get_piece_size()))


class WordTable:
    """Token ids of distinct marked words, as 32-bit numbers in bytes."""

    def __init__(self, model):
        self.model, self.separate = model, words_are_separate(model)
        self.words = re.compile(f"{SPACE}+[^{SPACE}]*")
        self.ids: dict[str, bytes] = {}
        self.characters = 0
        self.end = self._packed([model.eos_id()])

    @staticmethod
    def _packed(ids: list[int]) -> bytes:
        return np.array(ids, "<i4").tobytes()

    def _segment(self, words: list[str]) -> None:
        # The library puts the first mark before a text itself, except before an empty one.
        texts = [w[1:].replace(SPACE, " ") for w in words]
        for word, text, ids in zip(words, texts, self.model.encode(texts, num_threads=1)):
            if not text:
                ids = self.model.encode("a ")[len(self.model.encode("a")) :]
            self.ids[word] = self._packed(ids)
            self.characters += len(word)

    def encode(self, text: str | None) -> bytes:
        """The ids of a text and of its end, as 32-bit numbers."""
        if not text:
            return self.end
        if not self.separate:
            return self._packed(self.model.encode(text)) + self.end
        if self.characters > TABLE_CHARACTERS:
            self.ids.clear()
            self.characters = 0
        words = self.words.findall(SPACE + text.replace(" ", SPACE))
        new = set(words).difference(self.ids)
        if new:
            self._segment(list(new))
        return b"".join([*map(self.ids.__getitem__, words), self.end])


def id_lists(texts: list[bytes]) -> pa.Array:
    ends = np.cumsum([0, *(len(t) // 4 for t in texts)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(texts), "<i4")))


def read_model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def with_token_ids(docs: DataFrame, model_file: str, text_col: str = "text") -> DataFrame:
    """Adds ``token_ids``, ending in the end id. Null and empty texts have only that.
    An input column of that name is replaced, others are kept. The driver reads the
    model file."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(read_model(model_file))

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = WordTable(load_model(shared.value))
        for texts in batches:
            yield id_lists([table.encode(text.as_py()) for text in texts])

    rows = docs.select(F.struct("*").alias("row"))
    return rows.select(replace_columns("row", rows, {"token_ids": encode(F.col("row").getField(text_col))}))


def with_decoded_text(docs: DataFrame, model_file: str, ids_col: str = "token_ids") -> DataFrame:
    """Adds ``decoded``, the text of a list of token ids; null and empty lists give an
    empty text. An input column of that name is replaced, others are kept."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(read_model(model_file))

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = load_model(shared.value)
        for lists in batches:
            ids, ends = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_pylist()
            # One text's ids at a time become Python numbers, which take nine times the room.
            yield pa.array([model.decode(ids[a:b].tolist()) if a < b else "" for a, b in zip(ends, ends[1:])], pa.string())

    rows = docs.select(F.struct("*").alias("row"))
    return rows.select(replace_columns("row", rows, {"decoded": decode(F.col("row").getField(ids_col))}))


def token_round_trip(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Per document, the number and a digest of its token ids, and a digest of the text
    that they decode to. The model defaults to the 32,000-piece one in the folder
    named by TOKENIZER_DIR."""
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = with_token_ids(read_table(spark, data_dir, "documents").select("doc_id", "text"), path)
    both = with_decoded_text(encoded.select("doc_id", "token_ids"), path)
    return both.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
