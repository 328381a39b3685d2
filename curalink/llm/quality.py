"""Quality scores by nearest-neighbour voting.

Texts become latent-semantic vectors: weighted counts of hashed byte trigrams and
levels of a few shares, such as that of repeated words, projected on the leading singular vectors of a labelled sample. The sample is
small and bounded, so its vectors go to every executor; there each document is
compared with all of them, block by block, and its nearest neighbours vote with
their similarity as weight.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curalink.llm.common import replace_columns
from curalink.session import ship_package
from curalink.tables import read_table

#: Most labelled texts to learn from, drawn evenly by a hash of their id.
SAMPLE_ROWS = 4000
TRIGRAMS = 2048
LEVELS = 8
SHARES = 6
TERMS = TRIGRAMS + SHARES * LEVELS
DIMENSIONS = 64
#: Weight of a share's level beside the trigrams, which have length 1 together.
SHARE_WEIGHT = 0.2
NEIGHBOURS = 15
ACCEPTED = 0.7
BLOCK_ROWS = 512


def _shares(text: str, codes: np.ndarray) -> list[float]:
    """From 0 to 1: length, repeated words, words equal to the one before, repeated
    lines, capitals and ASCII signs."""
    words, lines = text.split(), text.splitlines()
    again = sum(a == b for a, b in zip(words, words[1:]))
    capitals = ((codes >= 65) & (codes <= 90)).sum()
    signs = ((codes > 32) & (codes < 48) | (codes > 57) & (codes < 65) | (codes > 90) & (codes < 97) | (codes > 122) & (codes < 127)).sum()
    return [
        min(len(codes).bit_length() / 20, 1), 1 - len(set(words)) / max(len(words), 1), again / max(len(words), 1),
        1 - len(set(lines)) / max(len(lines), 1), capitals / max(len(codes), 1), signs / max(len(codes), 1),
    ]


def term_counts(texts: list[str | None]) -> np.ndarray:
    """Per text, logarithms of the counts of hashed byte trigrams, then a one at the
    level of each share."""
    out = np.zeros((len(texts), TERMS), np.float32)
    for row, text in zip(out, texts):
        codes = np.frombuffer((text or "").encode(), np.uint8).astype(np.uint32)
        if len(codes) > 2:
            grams = (codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA77) + codes[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(21)
            row[:TRIGRAMS] = np.log1p(np.bincount(grams, minlength=TRIGRAMS))
        for i, share in enumerate(_shares(text or "", codes)):
            row[TRIGRAMS + i * LEVELS + min(int(share * LEVELS), LEVELS - 1)] = 1
    return out


class NeighbourVote:
    """A fitted scorer; holds the projection and the labelled vectors."""

    def __init__(self, counts: np.ndarray, labels: np.ndarray):
        blocks = [slice(i, i + BLOCK_ROWS) for i in range(0, len(counts), BLOCK_ROWS)]
        held = sum(((counts[b] > 0).sum(axis=0) for b in blocks), np.zeros(TERMS))
        self.weights = np.log((1 + len(counts)) / (1 + held)).astype(np.float32) + 1
        self.axes = np.eye(TERMS, DIMENSIONS, dtype=np.float32)
        if len(counts):
            products = np.zeros((TERMS, TERMS), np.float32)
            for b in blocks:
                own = self._scaled(counts[b])
                products += own.T @ own
            self.axes = np.ascontiguousarray(np.linalg.eigh(products)[1][:, -DIMENSIONS:])
        self.known = np.concatenate([self.vectors(counts[b]) for b in blocks] or [np.zeros((0, DIMENSIONS), np.float32)])
        self.labels = labels.astype(np.float32)

    def _scaled(self, counts: np.ndarray) -> np.ndarray:
        own = counts * self.weights
        grams = own[:, :TRIGRAMS]
        grams /= np.maximum(np.linalg.norm(grams, axis=1, keepdims=True), 1e-9)
        own[:, TRIGRAMS:] *= SHARE_WEIGHT
        return own

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        latent = self._scaled(counts) @ self.axes
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Per text, the share of label 1 among the nearest neighbours' weights;
        without any labelled text, one half."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        scores = []
        for start in range(0, len(texts), BLOCK_ROWS):
            near = self.vectors(term_counts(texts[start : start + BLOCK_ROWS])) @ self.known.T
            k = min(NEIGHBOURS, near.shape[1])
            best = np.argpartition(near, -k, axis=1)[:, -k:]
            weight = np.maximum(np.take_along_axis(near, best, axis=1), 1e-6).astype(np.float64) ** 8
            scores.append((weight * self.labels[best]).sum(axis=1) / weight.sum(axis=1))
        return np.concatenate([*scores, np.zeros(0)])


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", sample_rows: int = SAMPLE_ROWS) -> NeighbourVote:
    """Learns from at most sample_rows labelled texts. Rows without an id or a label
    are left out."""
    ship_package(docs.sparkSession)
    drawn = (
        labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
        .dropna().dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(sample_rows)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(drawn), "id")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = term_counts(batch["text"].tolist()).astype(np.float16)
            yield pd.DataFrame({"id": batch["id"], "label": batch["label"], "terms": [c.tobytes() for c in counts]})

    def learn(found: pd.DataFrame) -> pd.DataFrame:
        found = found.sort_values("id")
        counts = np.frombuffer(b"".join(map(bytes, found["terms"])), np.float16).reshape(-1, TERMS)
        return pd.DataFrame({"model": [pickle.dumps(NeighbourVote(counts, found["label"].to_numpy()))]})

    counted = texts.mapInPandas(count, "id long, label int, terms binary").dropDuplicates(["id"])
    # One task learns from the bounded sample; only the small model comes to the driver.
    learnt = counted.groupBy(F.lit(0).alias("all")).applyInPandas(learn, "model binary").first()
    return pickle.loads(learnt[0]) if learnt else NeighbourVote(np.zeros((0, TERMS), np.float16), np.zeros(0))


def with_quality(docs: DataFrame, model: NeighbourVote, text_col: str = "text") -> DataFrame:
    """Adds ``score``, from 0 to 1; higher means that label 1 is likelier. Null texts
    count as empty. An input column named ``score`` is replaced, others are kept."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(texts.tolist()))

    rows = docs.select(F.struct("*").alias("row"))
    return rows.select(replace_columns("row", rows, {"score": score(F.col("row").getField(text_col))}))


def held_out(id_col: str = "doc_id"):
    """A fixed quarter of all ids, never learned from."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def fit_on_labels(spark: SparkSession, docs: DataFrame, data_dir: str) -> NeighbourVote:
    """The model for a data folder's labels, without those held out."""
    return fit(docs, read_table(spark, data_dir, "labels").filter(~held_out()))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its quality score and whether it is accepted."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = with_quality(docs, fit_on_labels(spark, docs, data_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))
