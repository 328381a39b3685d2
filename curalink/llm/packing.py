"""Packs documents into training sequences of a fixed capacity.

Documents are dealt into blocks of bounded size. Within a block they are placed
from long to short, each into the fullest sequence that has room and holds
neither its source nor a copy of it. Sequences are kept by remaining room and
carry bitmaps of their sources and copy clusters; the search goes on to the next
larger room until a compatible one is found.
"""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curalink.llm.common import broadcast_within
from curalink.llm.jaccard_join import similar_groups
from curalink.session import checkpoint_dir, ship_package
from curalink.tables import read_table

CAPACITY = 8192
BLOCK_ROWS = 4096


def best_fit(items: list[tuple[int, int, int]], capacity: int) -> list[list[int]]:
    """Places items (length, source bit, cluster bit), given from long to short;
    returns the items of each sequence. Bits are 0 where nothing conflicts."""
    bins: list[list[int]] = []
    held: list[tuple[int, int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while by_room[r] has entries
    for i, (length, source, cluster) in enumerate(items):
        found, room, larger = None, length, rooms >> length
        while larger and found is None:
            step = (larger & -larger).bit_length() - 1
            room, larger = room + step, larger >> step
            found = next((b for b in by_room[room] if not held[b][0] & source and not held[b][1] & cluster), None)
            if found is None:
                room, larger = room + 1, larger >> 1
        if found is None:
            found, room = len(bins), capacity
            bins.append([])
            held.append((0, 0))
        else:
            by_room[room].remove(found)
            if not by_room[room]:
                rooms ^= 1 << room
        bins[found].append(i)
        held[found] = held[found][0] | source, held[found][1] | cluster
        by_room[room - length].append(found)
        rooms |= 1 << (room - length)
    return bins


def _pack_block(block: pd.DataFrame, capacity: int) -> pd.DataFrame:
    block = block.sort_values(["length", "id", "row"], ascending=[False, True, True])
    sources = {s: 1 << i for i, s in enumerate(block["source"].dropna().unique())}
    copies = [c for c, n in Counter(block["cluster"].dropna()).items() if n > 1]
    clusters = {c: 1 << i for i, c in enumerate(copies)}
    pieces = []
    for row in block.itertuples():
        # Only the last piece of a long document shares a sequence.
        for start in range(0, max(row.length, 1), capacity):
            pieces.append((min(capacity, row.length - start), sources.get(row.source, 0), clusters.get(row.cluster, 0), row.id, start))
    pieces.sort(key=lambda p: -p[0])
    number = int(block["block"].iloc[0]) << 32
    out = []
    for i, members in enumerate(best_fit([p[:3] for p in pieces], capacity)):
        own = [pieces[m] for m in members]
        out.append((number + i, [None if pd.isna(p[3]) else int(p[3]) for p in own], [p[4] for p in own], [p[0] for p in own], sum(p[0] for p in own)))
    return pd.DataFrame(out, columns=["sequence_id", "doc_ids", "starts", "lengths", "used"])


def pack(
    docs: DataFrame, length: Column, cluster: Column, capacity: int = CAPACITY, id_col: str = "doc_id", source_col: str = "source",
) -> DataFrame:
    """(sequence_id, doc_ids, starts, lengths, used): which part of which document
    each sequence holds.

    Every row is packed in full. A document longer than the capacity fills
    sequences of its own; its last part shares one. Null lengths count as 0 and
    take no room. Rows without a source or cluster conflict with nothing in that
    respect; rows may repeat, and null ids are kept. Other columns are not used."""
    checkpoint_dir(docs.sparkSession)
    ship_package(docs.sparkSession)
    rows = docs.select(
        F.col(id_col).cast("long").alias("id"), F.col(source_col).cast("string").alias("source"),
        F.coalesce(length, F.lit(0)).cast("long").alias("length"), cluster.cast("string").alias("cluster"),
        F.monotonically_increasing_id().alias("row"),
    ).checkpoint()
    blocks = max(1, -(-rows.count() // BLOCK_ROWS))
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks)))
    return dealt.groupBy("block").applyInPandas(
        lambda block: _pack_block(block, capacity),
        "sequence_id long, doc_ids array<long>, starts array<long>, lengths array<long>, used long",
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Packs texts for a byte-level model: one token per UTF-8 byte and one at the
    end of each text. Equal texts are copies."""
    return pack(docs, F.octet_length("text") + 1, F.sha2("text", 256))


def pack_near_copies_apart(docs: DataFrame) -> DataFrame:
    """Like pack_documents, but texts that share four fifths of their five-word
    shingles, directly or through others, are copies too."""
    # Ids may be null or shared, so texts are grouped by their hash; equal hashes
    # are taken as equal texts. Null texts have none and are copies of nothing.
    own = F.when(F.col("text").isNotNull(), F.xxhash64("text"))
    groups = similar_groups(docs.select(own.alias("own"), "text"), words=5, percent=80, id_col="own")
    led = groups.filter(F.col("own") != F.col("component_id")).groupBy("own").agg(F.min("component_id").alias("leader")).checkpoint()
    sizes = docs.select("doc_id", "source", (F.octet_length("text") + 1).alias("length"), own.alias("own"))
    clustered = sizes.join(broadcast_within(led, F.lit(16)), "own", "left")
    return pack(clustered, F.col("length"), F.coalesce("leader", "own"))


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences that hold no two near copies."""
    return pack_near_copies_apart(read_table(spark, data_dir, "documents"))
