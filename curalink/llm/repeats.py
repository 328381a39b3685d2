"""Removes long byte strings that occur more than once in a corpus.

Every window of ``length`` bytes is found by its anchor, the least of the short
runs inside it, so equal windows have equal anchors at the same place. Windows
that follow each other and share an anchor form a region. A region that occurs
twice as a whole is repeated as a whole; where only its anchor occurs again,
which happens at the ends of a copied passage, the suffixes that start at its
windows are sorted, and neighbours that share ``length`` bytes are repeats. The
sort compares suffixes by polynomial hashes taken from prefix sums. Copies are
counted before each shuffle and compared only once, and an anchor with very many
different surroundings is dealt out by window, so no task gathers all copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curalink.llm.common import broadcast_within
from curalink.llm.shingles import mix, powers
from curalink.session import checkpoint_dir, ship_package
from curalink.tables import read_table

LENGTH = 200
ANCHOR = 64
CHUNK_BYTES = 1 << 20
#: Regions compared in one task; anchors with more of them go another way.
BLOCK_REGIONS = 4000

_BASE = 0x9E3779B97F4A7C15
_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


class RunHashes:
    """Hashes of all runs of any length in some bytes, from prefix sums."""

    def __init__(self, data: bytes):
        n = len(data)
        self.back = np.full(n + 1, pow(_BASE, -1, 1 << 64), np.uint64)
        self.back[0] = 1
        self.back = self.back.cumprod(dtype=np.uint64)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_VALUES[np.frombuffer(data, np.uint8)] * powers(n), out=self.sums[1:], dtype=np.uint64)

    def of(self, starts: np.ndarray, lengths) -> np.ndarray:
        return mix((self.sums[starts + lengths] - self.sums[starts]) * self.back[starts])

    def all(self, length: int) -> np.ndarray:
        return mix((self.sums[length:] - self.sums[:-length]) * self.back[: len(self.sums) - length])


def _segments(texts: list[bytes], length: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """Pieces (text number, offset, bytes) in lists of limited size; pieces of a long
    text overlap so that every window lies in exactly one."""
    held, size = [], 0
    for i, text in enumerate(texts):
        for at in range(0, len(text) - length + 1, CHUNK_BYTES):
            held.append((i, at, text[at : at + CHUNK_BYTES + length - 1]))
            size += len(held[-1][2])
            if size >= CHUNK_BYTES:
                yield held
                held, size = [], 0
    if held:
        yield held


def regions(texts: list[bytes], length: int, anchor: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(text number, start, windows, anchor hash, region hash) as arrays."""
    span = length - anchor + 1
    for pieces in _segments(texts, length):
        data = b"".join(p[2] for p in pieces)
        hashes = RunHashes(data)
        grams = hashes.all(anchor)
        places = np.arange(len(grams), dtype=np.uint64)
        # Upper half: hash; lower half: the later place is less, so it wins ties.
        least = (grams & np.uint64(0xFFFFFFFF00000000)) | (np.uint64(0xFFFFFFFF) - places)
        size = 1
        while size * 2 <= span:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        if size < span:
            least = np.minimum(least[: len(least) - (span - size)], least[span - size :])
        sizes = np.array([len(p[2]) for p in pieces])
        begins = np.cumsum(sizes) - sizes
        owner = np.repeat(np.arange(len(pieces)), sizes - length + 1)
        first = np.arange(len(owner)) - np.repeat(np.cumsum(sizes - length + 1) - (sizes - length + 1), sizes - length + 1)
        starts = begins[owner] + first
        chosen = (np.uint64(0xFFFFFFFF) - (least[starts] & np.uint64(0xFFFFFFFF))).astype(np.int64)
        cuts = np.flatnonzero(np.concatenate([[True], (np.diff(chosen) != 0) | (np.diff(owner) != 0)]))
        windows = np.diff(np.concatenate([cuts, [len(owner)]]))
        own = owner[cuts]
        region = hashes.of(starts[cuts], windows + length - 1) ^ mix((starts[cuts] - chosen[cuts]).astype(np.uint64) * np.uint64(1 << 20) + windows.astype(np.uint64))
        yield (
            np.array([p[0] for p in pieces])[own], np.array([p[1] for p in pieces])[own] + first[cuts], windows,
            grams[chosen[cuts]].view(np.int64), region.view(np.int64),
        )


def _occurrences(docs: DataFrame, length: int, anchor: int, places: bool) -> DataFrame:
    """Anchors of all regions and, if asked for, the regions' hashes and places."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, sums = batch["id"].to_numpy(), batch["sum"].to_numpy()
            for text, start, windows, gram, region in regions([t.encode() for t in batch["text"]], length, anchor):
                frame = {"anchor": gram}
                if places:
                    frame |= {"region": region, "id": ids[text], "sum": sums[text], "start": start, "windows": windows}
                yield pd.DataFrame(frame)

    return docs.mapInPandas(rows, "anchor long" + (", region long, id long, sum long, start int, windows int" if places else ""))


class Suffixes:
    """Sorts suffixes of some bytes by their first ``length`` bytes, each group of
    suffixes on its own.

    Two suffixes are compared at the end of their common start, which a binary
    search over prefix hashes finds. All merges of one width run at once."""

    def __init__(self, data: bytes, hashes: RunHashes, starts: np.ndarray, groups: np.ndarray, length: int):
        self.data, self.codes, self.hashes = data, np.frombuffer(data, np.uint8), hashes
        self.starts, self.groups, self.length = starts, groups, length

        # Hashes of the runs of 1, 2, 4... bytes at every place; runs past the end differ from all.
        steps = [1 << bit for bit in reversed(range(length.bit_length()))]
        past = np.arange(3 * length, dtype=np.uint64)
        self.steps = [(step, np.concatenate([hashes.all(step), past])) for step in steps if step <= len(data)]

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many bytes the suffixes at a and b share at their start, at most length."""
        found = np.zeros(len(a), np.int64)
        for step, runs in self.steps:
            found += step * (runs[a + found] == runs[b + found])
        return np.minimum(found, self.length)

    def _before(self, a: np.ndarray, b: np.ndarray, ties: np.ndarray) -> np.ndarray:
        shared = self.common(a, b)
        at = np.minimum(shared, self.length - 1)
        return np.where(shared == self.length, ties, self.codes[a + at] < self.codes[b + at])

    def order(self) -> np.ndarray:
        order = np.argsort(self.groups, kind="stable")
        _, first, sizes = np.unique(self.groups[order], return_index=True, return_counts=True)
        first, end = np.repeat(first, sizes), np.repeat(first + sizes, sizes)
        place, width = np.arange(len(order)) - first, 1
        while width < sizes.max(initial=0):
            run = place // width
            other = first + (run ^ 1) * width
            moved = np.flatnonzero(other < end)
            low, high = other[moved], np.minimum(other + width, end)[moved]
            own, right = self.starts[order[moved]], run[moved] % 2 == 1
            searched = np.arange(len(moved))
            while len(searched):
                middle = (low[searched] + high[searched]) // 2
                before = self._before(self.starts[order[middle]], own[searched], right[searched])
                low[searched] = np.where(before, middle + 1, low[searched])
                high[searched] = np.where(before, high[searched], middle)
                searched = searched[low[searched] < high[searched]]
            target = first + run // 2 * 2 * width + place % width
            merged = order.copy()
            merged[target[moved] + low - other[moved]] = order[moved]
            order, width = merged, width * 2
        return order

    def repeated(self) -> np.ndarray:
        """Whether each suffix shares its first bytes with another of its group."""
        order = self.order()
        here, after = self.starts[order[:-1]], self.starts[order[1:]]
        equal = (self.groups[order[:-1]] == self.groups[order[1:]]) & (self.hashes.of(here, self.length) == self.hashes.of(after, self.length))
        if not self._same_bytes(here[equal], after[equal]):
            # Different strings with equal hashes: sort by the bytes themselves.
            keys = [(g, self.data[s : s + self.length]) for g, s in zip(self.groups.tolist(), self.starts.tolist())]
            order = np.array(sorted(range(len(keys)), key=keys.__getitem__))
            equal = np.array([keys[i] == keys[j] for i, j in zip(order[:-1], order[1:])], bool)
        again = np.zeros(len(order), bool)
        again[order[1:][equal]] = True
        again[order[:-1][equal]] = True
        return again

    def _same_bytes(self, a: np.ndarray, b: np.ndarray) -> bool:
        strings = np.lib.stride_tricks.sliding_window_view(self.codes, self.length)
        rows = 1 << 14
        return all((strings[a[i : i + rows]] == strings[b[i : i + rows]]).all() for i in range(0, len(a), rows))


def _runs(again: np.ndarray, owners: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Owner, start and end of each run of neighbouring windows that occur again."""
    again = np.concatenate([[False], again, [False]])
    new = np.concatenate([[True], np.diff(owners) != 0, [True]])
    first = np.flatnonzero(again[1:-1] & (~again[:-2] | new[:-1]))
    last = np.flatnonzero(again[1:-1] & (~again[2:] | new[1:]))
    return owners[first], starts[first], starts[last] + length


def _windows(block: pd.DataFrame, length: int) -> tuple:
    """The rows' bytes with their hashes; for every window of their regions, its
    place in these bytes, its row number and its start in the document."""
    counts = block["windows"].to_numpy()
    owners = np.repeat(np.arange(len(block)), counts)
    place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    sizes = counts + length - 1
    data = b"".join(map(bytes, block["bytes"]))
    return data, RunHashes(data), (np.cumsum(sizes) - sizes)[owners] + place, owners, block["start"].to_numpy()[owners] + place


def _repeats_in(block: pd.DataFrame, length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """The runs of windows that occur again among the rows' regions. Equal windows
    have the same anchor at the same distance, so only these are sorted together."""
    data, hashes, places, owners, starts = _windows(block, length)
    sizes = block["windows"].to_numpy() + length - 1
    region = np.repeat(np.arange(len(block)), sizes)[: len(data) - anchor + 1]
    own = block["anchor"].to_numpy().view(np.uint64)
    held = np.flatnonzero((hashes.all(anchor) == own[region]) & (np.arange(len(region)) + anchor <= np.cumsum(sizes)[region]))
    anchors = np.zeros(len(block), np.int64)
    anchors[region[held]] = held  # the last of several is the anchor
    groups = mix(own[owners] + (anchors[owners] - places).astype(np.uint64))
    return _runs(Suffixes(data, hashes, places, groups, length).repeated(), owners, starts, length)


def repeated_spans(docs: DataFrame, length: int = LENGTH, anchor: int = ANCHOR) -> DataFrame:
    """(id, sum, spans): per document the byte ranges covered by repeated windows,
    sorted and merged. docs has id, sum (which tells texts of one id apart) and text."""
    twice = _occurrences(docs, length, anchor, False).groupBy("anchor").count().filter("count > 1").select("anchor").checkpoint()
    found = _occurrences(docs, length, anchor, True).join(twice, "anchor").checkpoint()
    kinds = found.groupBy("anchor", "region").agg(F.min(F.struct("id", "sum", "start", "windows")).alias("r"), F.count("*").alias("n"))
    kinds = kinds.checkpoint()
    often = kinds.filter("n > 1").select("anchor", "region")
    whole = found.join(often, ["anchor", "region"]).select("id", "sum", "start", (F.col("start") + F.col("windows") + length - 1).alias("end"))

    # Anchors in different regions: one copy of each region is compared with the others.
    mixed = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).filter("kinds > 1")
    asked = kinds.join(mixed, "anchor").groupBy("r.id", "r.sum").agg(
        F.collect_list(F.struct("anchor", "kinds", "n", "r.start", "r.windows")).alias("asked")
    ).checkpoint()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row, check, text, asked_for in zip(batch["id"], batch["sum"], batch["text"], batch["asked"]):
                own = pd.DataFrame(list(asked_for))
                data = text.encode()
                own["bytes"] = [data[a : a + w + length - 1] for a, w in zip(own["start"], own["windows"])]
                yield own.assign(id=row, sum=check)

    texts = docs.join(asked, ["id", "sum"])
    parts = texts.mapInPandas(cut, "id long, sum long, anchor long, kinds long, n long, start int, windows int, bytes binary").checkpoint()

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        owners, starts, ends = _repeats_in(block, length, anchor)
        return pd.DataFrame({"id": block["id"].to_numpy()[owners], "sum": block["sum"].to_numpy()[owners], "start": starts, "end": ends})

    blocks = max(1, parts.count() // BLOCK_REGIONS)
    spans = "id long, sum long, start int, end int"
    few = parts.filter(F.col("kinds") <= BLOCK_REGIONS).groupBy(F.pmod("anchor", F.lit(blocks))).applyInPandas(compare, spans)

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            _, hashes, places, owners, starts = _windows(batch, length)
            yield pd.DataFrame({"window": hashes.of(places, length).view(np.int64), "id": batch["id"].to_numpy()[owners], "sum": batch["sum"].to_numpy()[owners], "start": starts})

    # An anchor with very many regions: its windows are counted across tasks.
    many = parts.filter(F.col("kinds") > BLOCK_REGIONS).mapInPandas(hashed, "window long, id long, sum long, start int")
    again = many.join(many.groupBy("window").count().filter("count > 1").select("window"), "window")
    counted = again.select("id", "sum", "start", (F.col("start") + length).alias("end"))

    merge = lambda runs, s: F.when(
        (F.size(runs) > 0) & (F.coalesce(F.get(runs, F.size(runs) - 1)["end"], F.lit(-1)) >= s["start"]),
        F.concat(
            F.slice(runs, 1, F.greatest(F.size(runs) - 1, F.lit(0))),
            F.array(F.struct(F.get(runs, F.size(runs) - 1)["start"].alias("start"), F.greatest(F.get(runs, F.size(runs) - 1)["end"], s["end"]).alias("end"))),
        ),
    ).otherwise(F.concat(runs, F.array(s)))
    none = F.array().cast("array<struct<start:int,end:int>>")
    listed = whole.union(few).union(counted).groupBy("id", "sum").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("all"))
    return listed.select("id", "sum", F.aggregate("all", none, merge).alias("spans"))


def without_repeats(docs: DataFrame, length: int = LENGTH, anchor: int = ANCHOR, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, spans, kept) for every row: the size of its text in UTF-8, the
    byte ranges removed and the bytes that remain.

    A byte is removed if a string of ``length`` bytes that covers it also starts
    elsewhere, in the same text or another; overlaps count, and all copies go.
    Null texts count as empty. Rows may repeat and share ids; rows that are equal
    are copies of each other. Other columns are not used."""
    checkpoint_dir(docs.sparkSession)
    ship_package(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("row"), text.alias("text")).select(
        F.coalesce("row", F.lit(-(1 << 63))).alias("id"), F.crc32("text").alias("sum"), "row", "text"
    )
    spans = repeated_spans(rows.select("id", "sum", "text"), length, anchor).checkpoint()
    joined = rows.join(broadcast_within(spans, F.size("spans") * 8), ["id", "sum"], "left")

    @F.pandas_udf("binary")
    def kept(texts: pd.Series, cuts: pd.Series) -> pd.Series:
        out = []
        for text, spans in zip(texts, cuts):
            data, at, parts = text.encode(), 0, []
            for s in spans if spans is not None else ():
                parts.append(data[at : s["start"]])
                at = s["end"]
            out.append(b"".join([*parts, data[at:]]))
        return pd.Series(out)

    none = F.array().cast("array<struct<start:int,end:int>>")
    return joined.select(
        F.col("row").alias(id_col), F.octet_length("text").cast("long").alias("n_bytes"), F.coalesce("spans", none).alias("spans"),
        kept("text", "spans").alias("kept"),
    )


def repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how much repeated text was removed, in how many runs, and a
    digest of what remains."""
    cleaned = without_repeats(read_table(spark, data_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return cleaned.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
