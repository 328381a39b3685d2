"""Compares names with the synonyms of compounds by their character trigrams.

Short names share trigrams with a large part of all others, so a join on trigrams makes
far more rows than there are close names. Here both sides are dealt into blocks of limited
size. Spark brings every two blocks together in one group, where common trigrams are
counted in an array, and only close names, or their numbers, become rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curalink.session import checkpoint_dir, ship_package

#: About so many names, and synonyms, are compared at once.
BLOCK_ROWS = 1 << 15
#: Close names found before they are handed on, give or take those of one name.
HELD_PAIRS = 1 << 20
#: Fills up names of fewer than three characters; stands for no character.
FILLER = "\U0010ffff"


def trigrams(c: Column) -> Column:
    """Distinct character trigrams of a lower-cased name (the whole name when shorter)."""
    name = F.lower(c)
    n = F.length(name)
    grams = F.transform(F.sequence(F.lit(1), F.greatest(n - 2, F.lit(1))), lambda i: F.substring(name, i, 3))
    return F.array_distinct(grams)


def _trigram_rows(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct trigrams of every text as numbers, and the text that each belongs to."""
    filled = [text.ljust(3, FILLER) for text in texts]
    points = np.frombuffer("".join(filled).encode("utf-32-le"), np.uint32).astype(np.uint64)
    lengths = np.array([len(text) for text in filled])
    owner = np.repeat(np.arange(len(filled)), lengths)
    grams = points[:-2] << np.uint64(42) | points[1:-1] << np.uint64(21) | points[2:]
    inside = owner[:-2] == owner[2:]
    values, codes = np.unique(grams[inside], return_inverse=True)
    own = np.unique(owner[:-2][inside] * len(values) + codes)
    return values[own % len(values)], own // len(values)


def _close(names: pa.Table, synonyms: pa.Table, least: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rows of names, rows of synonyms and their similarity, for the closest synonym of each
    compound. Synonyms are sorted by compound."""
    if not names.num_rows or not synonyms.num_rows:
        return
    texts, others = names["text"].to_pylist(), synonyms["synonym"].to_pylist()
    compound = synonyms["compound_name"].combine_chunks().dictionary_encode().indices.to_numpy()
    grams, owner = _trigram_rows(others)
    sizes = np.bincount(owner, minlength=len(others))
    order = np.argsort(grams, kind="stable")
    values, starts = np.unique(grams[order], return_index=True)
    holders = np.split(owner[order], starts[1:])
    wanted, wanted_by = _trigram_rows(texts)
    at = np.minimum(np.searchsorted(values, wanted), len(values) - 1)
    known = values[at] == wanted
    bounds = np.searchsorted(wanted_by, np.arange(len(texts) + 1))
    needed: dict[int, np.ndarray] = {}
    held, n_held = [], 0
    for row, (start, end) in enumerate(zip(bounds[:-1], bounds[1:])):
        lists = [holders[i] for i in at[start:end][known[start:end]]]
        if lists:
            n = int(end - start)
            if n not in needed:
                # Fewer in common cannot reach the least similarity; the small term allows for rounding.
                needed[n] = np.maximum(np.ceil((n + sizes) * least / (1 + least) - 1e-6), 1).astype(np.int64)
            common = np.bincount(np.concatenate(lists), minlength=len(others))
            hit = np.flatnonzero(common >= needed[n])
            held.append((np.full(len(hit), row), hit, common[hit] / (n + sizes[hit] - common[hit])))
            n_held += len(hit)
        if n_held and (n_held >= HELD_PAIRS or row == len(texts) - 1):
            rows, hits, similarity = (np.concatenate(part) for part in zip(*held))
            held, n_held = [], 0
            kept = similarity >= least
            for i in np.flatnonzero(similarity == 1):
                kept[i] = texts[rows[i]] != others[hits[i]]
            rows, hits, similarity = rows[kept], hits[kept], similarity[kept]
            if len(rows):
                first = np.flatnonzero((np.diff(rows, prepend=-1) != 0) | (np.diff(compound[hits], prepend=-1) != 0))
                yield rows[first], hits[first], np.maximum.reduceat(similarity, first)


def _in_blocks(names: DataFrame, synonyms: DataFrame):
    """Every block of names together with every block of synonyms. All synonyms of a
    compound are in one block."""
    checkpoint_dir(names.sparkSession)
    ship_package(names.sparkSession)
    left = names.select("Drugs", F.lower("Drugs").alias("text")).dropna().distinct().checkpoint()
    right = synonyms.select("compound_name", "synonym").dropna().distinct().checkpoint()
    parts, blocks = (-(-side.count() // BLOCK_ROWS) or 1 for side in (left, right))
    deal = lambda col, n: F.pmod(F.xxhash64(col), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = left.withColumn("part", deal("Drugs", parts)).withColumn("block", each(blocks))
    right = right.withColumn("block", deal("compound_name", blocks)).withColumn("part", each(parts))
    return left.groupBy("part", "block").cogroup(right.groupBy("part", "block"))


def close_compounds(names: DataFrame, synonyms: DataFrame, least: float) -> DataFrame:
    """(Drugs, compound_name, similarity): the share of character trigrams that a name and
    the closest synonym of a compound have in common, itself excepted, from ``least`` on."""

    def pairs(left: pa.Table, right: pa.Table) -> pa.Table:
        right = right.sort_by("compound_name")
        found = [
            pa.table({"Drugs": left["Drugs"].take(rows), "compound_name": right["compound_name"].take(hits), "similarity": similarity})
            for rows, hits, similarity in _close(left, right, least)
        ]
        none = pa.schema([("Drugs", pa.string()), ("compound_name", pa.string()), ("similarity", pa.float64())]).empty_table()
        return pa.concat_tables([none, *found])

    return _in_blocks(names, synonyms).applyInArrow(pairs, "Drugs string, compound_name string, similarity double")


def similarity_counts(names: DataFrame, synonyms: DataFrame, least: float) -> DataFrame:
    """(similarity, n): how many rows of close_compounds have each similarity."""

    def counts(left: pa.Table, right: pa.Table) -> pa.Table:
        total: Counter[float] = Counter()
        for _, _, similarity in _close(left, right.sort_by("compound_name"), least):
            values, n = np.unique(similarity, return_counts=True)
            total.update(dict(zip(values.tolist(), n.tolist())))
        return pa.table({"similarity": pa.array(total.keys(), pa.float64()), "n": pa.array(total.values(), pa.int64())})

    found = _in_blocks(names, synonyms).applyInArrow(counts, "similarity double, n long")
    return found.groupBy("similarity").agg(F.sum("n").alias("n"))


def pair_similarity(pairs: DataFrame, synonyms: DataFrame, least: float) -> DataFrame:
    """(Drugs, compound_name, similarity) as in close_compounds, for given pairs only."""
    named = pairs.select("Drugs", "compound_name").distinct().join(synonyms, "compound_name").filter(F.lower("Drugs") != F.col("synonym"))
    own, other = trigrams(F.col("Drugs")), trigrams(F.col("synonym"))
    sets = named.select("Drugs", "compound_name", own.alias("own"), other.alias("other"))
    similarity = F.size(F.array_intersect("own", "other")) / F.size(F.array_union("own", "other"))
    return sets.groupBy("Drugs", "compound_name").agg(F.max(similarity).alias("similarity")).filter(F.col("similarity") >= least)
