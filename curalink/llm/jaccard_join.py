"""Grouped prefix join: groups documents whose word shingles overlap.

Two documents are linked when the Jaccard similarity of their shingle sets
reaches a threshold. Such sets share a shingle among their first few, in any
fixed order; here shingles found in many documents come last. Documents with the
same first shingles and set size form one group, and groups are matched through
an index of these shingles.

Large groups of copies never form all pairs. Every shingle has a hub, one of the
groups that hold it. First each group is compared with the hub that it meets most
often, which joins most copies, then with its other hubs where both are still apart.
Only documents that are apart after that are compared with each other, on their full
sets and after a bitmap comparison that rules out most pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curalink.llm.common import broadcast_within
from curalink.llm.repeated_values import exploded_repeats
from curalink.llm.shingles import shingle_sets
from curalink.operators.graph import connected_components
from curalink.session import checkpoint_dir, ship_package
from curalink.tables import read_table

#: A shingle is frequent if at least one document in so many holds it.
FREQUENT_SHARE = 8000
#: Frequent shingles are counted by so many leading bits of their hash.
ORDER_BITS = 20
#: Texts whose sets are held at once.
SLICE_ROWS = 1000
#: Texts for each partition of what is saved about them. More partitions than that cost a
#: task and files each, in every one of many small steps.
PARTITION_TEXTS = 1 << 13
#: A parity bitmap of 256 places for every set, as four numbers.
FOLDS = ("fold0", "fold1", "fold2", "fold3")


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches in smaller pieces, as the sets of many texts take more room than the texts."""
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS)


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    """A column of lists of 64-bit numbers."""
    ends = np.cumsum([0] + [len(a) for a in arrays], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*arrays, np.zeros(0, np.uint64)]).view(np.int64)))


def _frequency(docs: DataFrame, words: int) -> np.ndarray:
    """How often frequent shingles occur, by the first ORDER_BITS of their hash. Rarer
    ones may be missed or undercounted and others share a count, which changes the
    order but no result."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Half of each hash tells shingles apart well enough to count them.
            halves = [np.zeros(0, np.uint32)]
            for part in _slices([batch]):
                halves += [(own >> np.uint64(32)).astype(np.uint32) for own in shingle_sets(part.column("text").to_pylist(), words)]
            held = np.concatenate(halves)
            del halves
            held.sort()
            again, n = np.unique(held[1:][held[1:] == held[:-1]], return_counts=True)
            often = n + 1 >= max(2, batch.num_rows // FREQUENT_SHARE)
            yield pa.RecordBatch.from_arrays([pa.array(again[often].view(np.int32)), pa.array(n[often] + 1)], ["half", "n"])

    total = docs.count()
    found = docs.select("text").mapInArrow(count, "half int, n long").groupBy("half").agg(F.sum("n").alias("n"))
    frequent = found.filter(F.col("n") >= max(3, total // FREQUENT_SHARE))
    leading = F.shiftrightunsigned("half", 32 - ORDER_BITS)
    counts = frequent.groupBy(leading.alias("at")).agg(F.sum("n").alias("n")).toArrow()  # at most 2 ** ORDER_BITS rows
    table = np.zeros(1 << ORDER_BITS, np.int64)
    table[counts["at"].to_numpy()] = counts["n"].to_numpy()
    return table


def _first_shingles(own: np.ndarray, often: np.ndarray, first: int) -> np.ndarray:
    """The first shingles of a set, from rare to frequent; equally frequent ones rise."""
    rare = own[often == 0]
    return rare[:first] if len(rare) >= first else own[np.argsort(often, kind="stable")[:first]]


def _parity(own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bitmaps with the parity of the shingles at each place: one as long as the set needs,
    and one of 256 places."""
    size = max(64, 1 << len(own).bit_length())
    odd = (np.bincount((own & np.uint64(max(size, 256) - 1)).astype(np.int64), minlength=max(size, 256)) & 1).astype(np.uint8)
    folded = lambda places: np.packbits(np.bitwise_xor.reduce(odd.reshape(-1, places)), bitorder="little").view(np.uint64)
    return folded(size), folded(256)


def _prefixes(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(id, n, node, grp, bits, prefix, ..., row): the size of a document's set, hashes
    of the set and of its group, parity bitmaps, the first shingles and a row number."""
    known = docs.sparkSession.sparkContext.broadcast(_frequency(docs, words))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            sizes, nodes, groups, bits, prefixes, folds = [], [], [], [], [], []
            for own in shingle_sets(batch.column("text").to_pylist(), words):
                n = len(own)
                first = n - -(-percent * n // 100) + 1 if n else 0
                prefix = _first_shingles(own, known.value[own >> np.uint64(64 - ORDER_BITS)], first)
                parity, fold = _parity(own)
                sizes.append(n)
                nodes.append(xxhash.xxh3_128_digest(own.tobytes()))
                groups.append(xxhash.xxh3_128_digest(prefix.tobytes(), seed=n))
                bits.append(parity)
                prefixes.append(prefix)
                folds.append(fold)
            columns = [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.binary()), pa.array(groups, pa.binary()), _lists(bits), _lists(prefixes)]
            columns += [pa.array(fold) for fold in np.array(folds).view(np.int64).T]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n", "node", "grp", "bits", "prefix", *FOLDS])

    folds = "".join(f", {name} long" for name in FOLDS)
    found = docs.mapInArrow(rows, f"id long, n long, node binary, grp binary, bits array<long>, prefix array<long>{folds}")
    return found.withColumn("row", F.monotonically_increasing_id()).checkpoint()


def _fewest_apart(a: Column, b: Column) -> Column:
    """At least so many shingles are in one set only. Bitmaps hold the parity of the
    shingles at each place; a longer one is folded to the length of the other."""
    length = F.least(F.size(a), F.size(b))
    xor = lambda x, y: x.bitwiseXOR(F.coalesce(y, F.lit(0).cast("long")))
    fold = lambda m: F.when(F.size(m) > length, F.zip_with(F.slice(m, 1, length), F.slice(m, length + 1, length), xor)).otherwise(m)
    differ = F.zip_with(fold(a), fold(b), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.aggregate(differ, F.lit(0), lambda total, n: total + n)


def _links(pairs: DataFrame, classes: DataFrame, docs: DataFrame, words: int, percent: int, partitions: int) -> DataFrame:
    """(src, dst): the pairs (a, b) of sets that reach the threshold."""
    side = lambda s: classes.select(*[F.col(c).alias(f"{c}_{s}") for c in ("num", "n", "bits")]).withColumnRenamed(f"num_{s}", s)
    # Sets at the threshold differ in at most (100 - percent) / (100 + percent) of both sizes.
    close = _fewest_apart(F.col("bits_a"), F.col("bits_b")) * (100 + percent) <= (F.col("n_a") + F.col("n_b")) * (100 - percent)
    likely = pairs.join(side("a"), "a").join(side("b"), "b").filter(close).select("a", "b", "n_a", "n_b").coalesce(partitions).checkpoint()
    ends = likely.select(F.explode(F.array("a", "b")).alias("num")).distinct()
    wanted = classes.join(ends, "num").select("id", "num", "node").coalesce(partitions).checkpoint()

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            own = list(shingle_sets(batch.column("text").to_pylist(), words))
            # An id may stand for several texts; only the right one counts.
            kept = [i for i, node in enumerate(batch.column("node").to_pylist()) if xxhash.xxh3_128_digest(own[i].tobytes()) == node]
            yield pa.RecordBatch.from_arrays([batch.column("num").take(pa.array(kept, pa.int64())), _lists([own[i] for i in kept])], ["num", "own"])

    texts = docs.join(broadcast_within(wanted, F.lit(32)), "id").select("num", "node", "text")
    # Copies of a text may share its id. One of them is enough: each further one would
    # repeat every pair of the text.
    full = texts.mapInArrow(sets, "num long, own array<long>").dropDuplicates(["num"])
    common = F.size(F.array_intersect("own_a", "own_b"))
    return (
        likely.join(full.select(F.col("num").alias("a"), F.col("own").alias("own_a")), "a")
        .join(full.select(F.col("num").alias("b"), F.col("own").alias("own_b")), "b")
        .filter(common * (100 + percent) >= (F.col("n_a") + F.col("n_b")) * percent)
        .select(F.col("a").alias("src"), F.col("b").alias("dst"))
        .coalesce(partitions)
        .checkpoint()
    )


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id) for every row: the size of its shingle set and
    the least id that it reaches by links, its own included.

    Words are runs of characters other than ASCII white space, A-Z lower-cased.
    Fewer than ``words`` words form one shingle together. Texts that are null or
    blank have no shingles and no links. Rows without an id are linked with
    nothing and get no component. Rows may repeat. Other columns are not used."""
    spark = docs.sparkSession
    checkpoint_dir(spark)
    ship_package(spark)
    slim = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows = _prefixes(slim, words, percent)
    partitions = max(1, -(-rows.count() // PARTITION_TEXTS))
    filled = rows.filter((F.col("n") > 0) & F.col("id").isNotNull())
    classes = (
        filled.groupBy("node")
        .agg(F.min("id").alias("id"), *[F.first(c).alias(c) for c in ("n", "grp", "bits", *FOLDS)])
        .coalesce(partitions)
        .withColumn("num", F.monotonically_increasing_id())
        .checkpoint()
    )
    leaders = classes.groupBy("grp").agg(F.min("num").alias("leader"), F.count("*").alias("members"))
    heads = filled.groupBy("grp").agg(F.min("row").alias("row"))
    groups = leaders.join(heads, "grp").coalesce(partitions).checkpoint()
    members = classes.join(groups.filter("members > 1").select("grp", "leader"), "grp", "left").select(
        "num", "n", *FOLDS, F.coalesce("leader", "num").alias("leader")
    ).coalesce(partitions).checkpoint()
    # One row stands for each group; its shingles are read where they were saved.
    first_rows = filled.select("row", "n", "prefix").join(broadcast_within(groups.select("row", "leader"), F.lit(16)), "row")
    index = exploded_repeats(first_rows.select("leader", "n", "prefix"), "prefix", "shingle", "place")
    # The hub has the fewest rare shingles of its own: it is the plainest copy.
    hubs = index.groupBy("shingle").agg(F.min(F.struct("place", "leader", "n")).alias("hub"), F.count("*").alias("groups")).filter("groups > 1")
    shared = index.join(hubs.select("shingle", "hub"), "shingle").checkpoint()

    def fits(n_a: Column, n_b: Column, place_a: Column, place_b: Column) -> Column:
        """Whether sets of these sizes can reach the threshold if this is their first
        common shingle: all that come before it are in one set only."""
        sizes = F.least(n_a, n_b) * 100 >= F.greatest(n_a, n_b) * percent
        return sizes & ((place_a + place_b) * (100 + percent) <= (n_a + n_b) * (100 - percent))

    reached = fits(F.col("n"), F.col("hub.n"), F.col("place"), F.col("hub.place"))
    to_hubs = (
        shared.filter((F.col("leader") != F.col("hub.leader")) & reached)
        .groupBy(F.col("hub.leader").alias("a"), F.col("leader").alias("b")).agg(F.count("*").alias("common")).coalesce(partitions).checkpoint()
    )
    best = to_hubs.groupBy("b").agg(F.max_by("a", F.struct("common", -F.col("a"))).alias("a")).select("a", "b")
    to_leaders = members.filter("num != leader").select(F.col("leader").alias("a"), F.col("num").alias("b"))
    near = _links(best.union(to_leaders), classes, slim, words, percent, partitions)
    joined = connected_components(classes.select("num"), near, "num").coalesce(partitions).checkpoint()
    at = lambda s: joined.select(F.col("num").alias(s), F.col("component").alias(f"{s}_in"))
    others = to_hubs.join(at("a"), "a").join(at("b"), "b").filter("a_in != b_in").select("a", "b")
    joined = _merged(joined, _links(others, classes, slim, words, percent, partitions)).coalesce(partitions).checkpoint()

    # Shingles, and groups, whose documents are still in several components.
    placed = members.join(joined, "num")
    spread = placed.groupBy("leader").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    own_keys = spread.filter("low != high").select(F.xxhash64("leader").alias("shingle"), F.lit(0).alias("place"), "leader")
    open_keys = (
        shared.join(spread, "leader").groupBy("shingle").agg(F.min("low").alias("low"), F.max("high").alias("high")).filter("low != high")
    )
    keys = shared.join(open_keys, "shingle", "left_semi").select("shingle", "place", "leader").union(own_keys)
    entries = keys.join(placed, "leader").select("shingle", "place", "num", "n", *FOLDS, "component").checkpoint()
    side = lambda s: entries.select("shingle", *[F.col(c).alias(f"{c}_{s}") for c in ("place", "num", "n", *FOLDS, "component")])
    # Short bitmaps rule out most pairs before they become rows.
    differ = sum(F.bit_count(F.col(f"{f}_a").bitwiseXOR(F.col(f"{f}_b"))) for f in FOLDS)
    apart = (F.col("component_a") < F.col("component_b")) & (differ * (100 + percent) <= (F.col("n_a") + F.col("n_b")) * (100 - percent))
    pairs = side("a").join(side("b"), "shingle").filter(apart & fits(*[F.col(c) for c in ("n_a", "n_b", "place_a", "place_b")]))
    pairs = pairs.select(F.col("num_a").alias("a"), F.col("num_b").alias("b"))
    far = _links(pairs.distinct(), classes, slim, words, percent, partitions)

    named = classes.select("num", "node", "id").join(_merged(joined, far), "num")
    least = named.groupBy("component").agg(F.min("id").alias("component_id"))
    by_node = named.join(least, "component").select("node", "component_id")
    return (
        rows.select("id", "n", F.when(F.col("n") > 0, F.col("node")).alias("node"))
        .join(by_node, "node", "left")
        .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))
    )


def _merged(joined: DataFrame, links: DataFrame) -> DataFrame:
    """(num, component) after further links between the documents of components."""
    at = lambda s: joined.select(F.col("num").alias(s), F.col("component").alias(f"{s}_in"))
    between = links.join(at("src"), "src").join(at("dst"), "dst").select(F.col("src_in").alias("src"), F.col("dst_in").alias("dst"))
    whole = connected_components(joined.select(F.col("component").alias("num")), between, "num")
    return joined.join(whole.select(F.col("num").alias("component"), F.col("component").alias("whole")), "component").select("num", F.col("whole").alias("component"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of texts that share nine tenths of its
    three-word shingles, directly or through others."""
    return similar_groups(read_table(spark, data_dir, "documents"), words=3, percent=90)
