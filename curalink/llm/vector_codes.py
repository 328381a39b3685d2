"""Compresses vectors to one small code per part, with exactly computed codebooks.

Vectors are cut into equal parts, and each part position gets a codebook that
k-means refines. Nearest entries are found through metric trees instead of one
point at a time. A tree is built from the middle: anchors claim the points nearest
to them, are merged pairwise up to the root, and are split in the same way down to
the leaves. Each ball keeps the sum and number of its points. On the way down a
ball inherits its parent's candidate entries and drops those that no point in it
can prefer; once one is left, it owns the whole ball and takes the stored sum.

Trees are built once, for blocks of rows, and saved; every later pass sends only
sums per codebook entry between tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, fields
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from curalink.llm.common import broadcast_within
from curalink.llm.vectors import matrix, scaled_floor, usable_vectors
from curalink.session import checkpoint_dir, ship_package
from curalink.tables import read_table

PARTS = 16
ENTRIES = 64
ROUNDS = 2
#: Components become whole numbers of this fraction, at most LIMIT of them either way.
SCALE = 256
LIMIT = 1 << 26
#: Balls with fewer points are not split further.
LEAF_POINTS = 100


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(a - b, dtype="float64").sum(-1))


@dataclass
class Tree:
    """Balls with parents before children. Ball i holds order[start[i]:stop[i]]."""

    order: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    parent: np.ndarray
    depth: np.ndarray
    inner: np.ndarray
    radius: np.ndarray
    total: np.ndarray


#: How trees are stored.
TREE_TYPES = {"radius": pa.float64(), "total": pa.int64()}
TREE_STRUCT = pa.struct([(f.name, pa.list_(TREE_TYPES.get(f.name, pa.int32()))) for f in fields(Tree)])
TREE_SQL = "struct<" + ",".join(f"{f.name}:array<{'double' if f.name == 'radius' else 'bigint' if f.name == 'total' else 'int'}>" for f in fields(Tree)) + ">"


def claim(points: np.ndarray) -> list[np.ndarray]:
    """Splits points among about as many anchors as the square root of their number.
    Each new anchor is the point farthest from its own; it takes the points nearer to
    it, and by the triangle inequality skips those closer to their anchor than half
    the way between both."""
    owner = np.zeros(len(points), "int64")
    reach = distances(points, points[0])
    anchors = [0]
    while len(anchors) < max(2, isqrt(len(points))) and reach.max() > 0:
        new = int(reach.argmax())
        gaps = distances(points[anchors], points[new])
        open_to = np.flatnonzero(reach > gaps[owner] / 2)
        to_new = distances(points[open_to], points[new])
        won = to_new < reach[open_to]
        owner[open_to[won]], reach[open_to[won]] = len(anchors), to_new[won]
        anchors.append(new)
    return [np.flatnonzero(owner == i) for i in range(len(anchors))]


def merge_pairs(groups: list[np.ndarray], points: np.ndarray) -> list[tuple[int, int]]:
    """Merges two groups at a time, always those that the smallest ball encloses, and
    returns the pairs; the n-th pair is group len(groups) + n from then on."""
    count = len(groups)
    centre = np.zeros((2 * count - 1, points.shape[1]))
    radius, weight = np.zeros(2 * count - 1), np.zeros(2 * count - 1)
    for i, members in enumerate(groups):
        centre[i], weight[i] = points[members].mean(0), len(members)
        radius[i] = distances(points[members], centre[i]).max()
    enclosing = np.full((2 * count - 1, 2 * count - 1), np.inf)
    for i in range(1, count):
        enclosing[i, :i] = distances(centre[:i], centre[i]) + radius[:i] + radius[i]
    alive = np.arange(2 * count - 1) < count
    pairs = []
    for new in range(count, 2 * count - 1):
        a, b = np.unravel_index(enclosing[:new, :new].argmin(), (new, new))
        pairs.append((int(a), int(b)))
        weight[new] = weight[a] + weight[b]
        centre[new] = (weight[a] * centre[a] + weight[b] * centre[b]) / weight[new]
        radius[new] = max(distances(centre[a], centre[new]) + radius[a], distances(centre[b], centre[new]) + radius[b])
        alive[[a, b]] = False
        enclosing[[a, b]], enclosing[:, [a, b]] = np.inf, np.inf
        left = np.flatnonzero(alive)
        enclosing[new, left] = distances(centre[left], centre[new]) + radius[left] + radius[new]
        alive[new] = True
    return pairs


def build_tree(points: np.ndarray) -> Tree:
    """A metric tree over points, one row of whole numbers each."""
    order: list[np.ndarray] = []
    balls: list[list[int]] = []  # start, stop, parent, depth, whether it has children
    filled = 0
    pending = [(np.arange(len(points)), None, -1, 0)]
    # Items are (members, subtree, parent, depth); a subtree names merged groups.
    while pending:
        members, subtree, parent, depth = pending.pop()
        if subtree is None and len(members) > LEAF_POINTS and (points[members] != points[members[0]]).any():
            groups = [members[g] for g in claim(points[members])]
            subtree = (len(groups) * 2 - 2, groups, merge_pairs(groups, points))
        ball = len(balls)
        balls.append([filled, filled + len(members), parent, depth, int(subtree is not None)])
        if subtree is None:
            order.append(members)
            filled += len(members)
            continue
        node, groups, pairs = subtree
        for child in pairs[node - len(groups)]:
            if child < len(groups):
                pending.append((groups[child], None, ball, depth + 1))
            else:
                pending.append((members_of(child, groups, pairs), (child, groups, pairs), ball, depth + 1))
    start, stop, parent, depth, inner = np.array(balls, "int64").T
    order = np.concatenate(order)
    ordered = points[order]
    sums = np.vstack([np.zeros((1, points.shape[1]), "int64"), ordered.cumsum(0)])
    total = sums[stop] - sums[start]
    centre = total / (stop - start)[:, None]
    radius = np.zeros(len(start))
    for level in range(depth.max() + 1):  # balls of a level are apart, in the order of their points
        at = np.flatnonzero(depth == level)
        at = at[start[at].argsort()]
        covered = np.repeat(np.arange(len(at)), (stop - start)[at])
        rows = np.concatenate([np.arange(a, b) for a, b in zip(start[at], stop[at])])
        radius[at] = np.maximum.reduceat(distances(ordered[rows], centre[at][covered]), np.cumsum([0, *(stop - start)[at][:-1]]))
    return Tree(order, start, stop, parent, depth, inner, radius, total.ravel())


def members_of(node: int, groups: list[np.ndarray], pairs: list[tuple[int, int]]) -> np.ndarray:
    found, todo = [], [node]
    while todo:
        n = todo.pop()
        if n < len(groups):
            found.append(groups[n])
        else:
            todo += pairs[n - len(groups)]
    return np.concatenate(found)


def owners(tree: Tree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The entry that owns each ball, -1 where several are left; the topmost owned
    balls; and the entries left per ball."""
    balls, width = len(tree.start), entries.shape[1]
    centre = tree.total.reshape(balls, width) / (tree.stop - tree.start)[:, None]
    twins = (entries[:, None] == entries[None]).all(-1)  # of equal entries the first one counts
    left = np.tile(twins.argmax(1) == np.arange(len(entries)), (balls, 1))
    owner = np.full(balls, -1)
    topmost = []
    for level in range(tree.depth.max() + 1):
        at = np.flatnonzero(tree.depth == level)
        if level:
            owner[at] = owner[tree.parent[at]]
            at = at[owner[at] < 0]
            left[at] = left[tree.parent[at]]
        gap = np.where(left[at], distances(centre[at][:, None], entries[None]), np.inf)
        # An entry farther than the best one by over the ball's width is no point's nearest.
        reach = gap.min(1) + 2 * tree.radius[at]
        left[at] = gap <= (reach * (1 + 1e-9) + 1e-6)[:, None]
        owned = at[left[at].sum(1) == 1]
        owner[owned] = left[owned].argmax(1)
        topmost.append(owned)
    return owner, np.concatenate(topmost), left


def nearest(tree: Tree, ordered: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry of each point in tree order, ties to the first; the topmost
    owned balls; and the points that no owned ball covers."""
    owner, topmost, left = owners(tree, entries)
    leaves = np.flatnonzero(tree.inner == 0)
    leaf = np.repeat(leaves, (tree.stop - tree.start)[leaves])
    codes = owner[leaf]
    single = np.flatnonzero(codes < 0)
    if len(single):
        point, entry = np.nonzero(left[leaf[single]])
        gap = np.square(ordered[single[point]] - entries[entry]).sum(-1)
        least = np.minimum.reduceat(gap, np.flatnonzero(np.diff(point, prepend=-1)))
        hits = np.flatnonzero(gap == least[point])
        codes[single] = entry[hits[np.unique(point[hits], return_index=True)[1]]]
    return codes, topmost, single


def part_points(points: np.ndarray, part: int, parts: int) -> np.ndarray:
    width = points.shape[1] // parts
    return points[:, part * width : (part + 1) * width]


def tree_arrays(tree: Tree) -> dict[str, np.ndarray]:
    return {f.name: getattr(tree, f.name) for f in fields(Tree)}


def save_blocks(vectors: DataFrame, vector_col: str, length: int, parts: int) -> DataFrame:
    """One row per block of vectors: the other columns of its rows, their points, and
    one tree per part. Saved, so that a lost executor costs no tree twice."""
    others = [f for f in vectors.schema.fields if f.name != vector_col]
    schema = StructType([StructField("rows", ArrayType(StructType(others)))])
    names = [f.name for f in others]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            points = scaled_floor(matrix(batch.column(vector_col), length), SCALE, LIMIT)
            trees = [tree_arrays(build_tree(part_points(points, part, parts))) for part in range(parts)]
            rows = pa.StructArray.from_arrays([batch.column(n) for n in names], names)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.ListArray.from_arrays([0, len(rows)], rows),
                    pa.array([points.astype("int32").ravel()], pa.list_(pa.int32())),
                    pa.array([trees], pa.list_(TREE_STRUCT)),
                ],
                ["rows", "points", "trees"],
            )

    checkpoint_dir(vectors.sparkSession)
    columns = f"{schema.simpleString()[7:-1].replace('rows:', 'rows ', 1)}, points array<int>, trees array<{TREE_SQL}>"
    return vectors.mapInArrow(build, columns).checkpoint()


def read_blocks(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[pa.Array, np.ndarray, list[Tree]]]:
    """(rows, points, trees) of every saved block."""
    for batch in batches:
        for i in range(batch.num_rows):
            saved = batch.column("trees")[i].values
            trees = [Tree(*(saved.field(f.name)[part].values.to_numpy().astype("float64" if f.name == "radius" else "int64") for f in fields(Tree))) for part in range(len(saved))]
            yield batch.column("rows")[i].values, batch.column("points")[i].values.to_numpy().astype("int64").reshape(-1, length), trees


def refine(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """One round: every entry moves to the mean of its points, rounded down; entries
    without points stay. Each task sends one row per entry that it used."""
    parts, _, width = books.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, total = np.zeros(books.shape[:2], "int64"), np.zeros(books.shape, "int64")
        for _, points, trees in read_blocks(batches, parts * width):
            for part, tree in enumerate(trees):
                ordered = part_points(points, part, parts)[tree.order]
                codes, topmost, single = nearest(tree, ordered, books[part])
                np.add.at(number[part], codes[tree.start[topmost]], (tree.stop - tree.start)[topmost])
                np.add.at(total[part], codes[tree.start[topmost]], tree.total.reshape(-1, width)[topmost])
                np.add.at(number[part], codes[single], 1)
                np.add.at(total[part], codes[single], ordered[single])
        part, entry = np.nonzero(number)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), pa.array(number[part, entry]), pa.array(list(total[part, entry]), pa.list_(pa.int64()))],
            ["part", "entry", "number", "total"],
        )

    found = blocks.mapInArrow(sums, "part bigint, entry bigint, number bigint, total array<bigint>")
    summed = found.groupBy("part", "entry").agg(F.sum("number"), F.array(*[F.sum(F.col("total")[i]) for i in range(width)]))
    moved = books.copy()
    for part, entry, number, total in summed.collect():  # at most one row per codebook entry
        moved[part, entry] = np.array(total, "int64") // number
    return moved


def encode(blocks: DataFrame, books: np.ndarray) -> DataFrame:
    """The rows of all blocks with ``codes``, the nearest entry of each part, and
    ``error``, the squared distances to them added up."""
    parts, _, width = books.shape
    others = blocks.schema["rows"].dataType.elementType
    schema = StructType([*others.fields, StructField("codes", ArrayType(IntegerType())), StructField("error", LongType())])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, points, trees in read_blocks(batches, parts * width):
            codes, error = np.zeros((len(points), parts), "int32"), np.zeros(len(points), "int64")
            for part, tree in enumerate(trees):
                own = part_points(points, part, parts)
                codes[tree.order, part] = nearest(tree, own[tree.order], books[part])[0]
                error += np.square(own - books[part, codes[:, part]]).sum(-1)
            listed = pa.ListArray.from_arrays(pa.array(np.arange(len(points) + 1) * parts, pa.int32()), pa.array(codes.ravel()))
            yield pa.RecordBatch.from_arrays([*rows.flatten(), listed, pa.array(error)], schema.names)

    return blocks.mapInArrow(assign, schema)


def compress(df: DataFrame, id_col: str, vector_col: str, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """The usable rows without their vector but with ``codes`` and ``error``, and the
    codebooks (part, entry, component).

    The codebooks start from the vectors with the smallest ids; rows with equal ids
    come in order of their vectors, those without an id last. A table with fewer
    vectors gets as many entries. Input columns named like added ones give way.
    The vectors' length must be a multiple of the number of parts."""
    ship_package(df.sparkSession)
    kept, length = usable_vectors(df.drop("codes", "error"), vector_col)
    if length % parts:
        raise ValueError(f"vectors of {length} numbers cannot be cut into {parts} equal parts")
    first = kept.select(vector_col).orderBy(F.col(id_col).asc_nulls_last(), vector_col).limit(entries).collect()
    start = scaled_floor(np.array([r[0] for r in first], "float64").reshape(len(first), length), SCALE, LIMIT)
    books = start.reshape(len(first), parts, length // parts).swapaxes(0, 1)
    blocks = save_blocks(kept, vector_col, length, parts)
    for _ in range(rounds):
        books = refine(blocks, books)
    return encode(blocks, books), books


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per usable embedding its code in hexadecimal, its error, the error of all
    embeddings with its label (null where no long holds it), and a digest of the
    codebooks."""
    found, books = compress(read_table(spark, data_dir, "embeddings").select("vec_id", "label", "embedding"), "vec_id", "embedding")
    coded = found.checkpoint()
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.try_sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(broadcast_within(labels, F.lit(16)), F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id",
        F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "").alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )
