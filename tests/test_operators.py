"""Distributed operators against brute-force answers, including a hot key
that spans many slices and partitions."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from curalink.operators.graph import connected_components, star_edges
from curalink.operators.ordering import SLICE_LINES, dense_positions, ordered_join
from curalink.operators.states import append, stored


def test_ordered_join_hot_key_over_many_slices(spark):
    rng = random.Random(7)
    rows = []
    # One hot key over three files and several slices, a cold key, and null values.
    for f in ("a.tsv", "b.tsv", "c.tsv"):
        for line in rng.sample(range(1, 3 * SLICE_LINES), 4000):
            for pos in range(rng.randint(1, 2)):
                rows.append(("hot", f, line, pos, f"{f}:{line}:{pos}"))
    rows += [("cold", "a.tsv", 5, 0, "x"), ("cold", "a.tsv", 5, 1, None), ("none", "a.tsv", 1, 0, None)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "k string, f string, line bigint, pos int, v string").repartition(7)
    got = {r.k: r.joined for r in ordered_join(df, ["k"], "f", "line", ["pos"], "v").collect()}
    expected = {}
    for k in ("hot", "cold"):
        vals = sorted((f, line, pos, v) for kk, f, line, pos, v in rows if kk == k and v is not None)
        expected[k] = ", ".join(v for *_, v in vals)
    assert got == expected


def test_dense_positions_across_partitions(spark):
    rng = random.Random(3)
    keys = [(rng.randint(0, 50), f"n{i}") for i in range(5000)]
    df = spark.createDataFrame(keys, "score int, name string").repartition(9)
    ranked = dense_positions(df, [F.desc("score"), F.asc("name")])
    got = {r.name: r["rank"] for r in ranked.collect()}
    expected = {name: i + 1 for i, (_, name) in enumerate(sorted(keys, key=lambda x: (-x[0], x[1])))}
    assert got == expected


def test_connected_components_match_union_find(spark):
    rng = random.Random(11)
    memberships = [(f"s{rng.randint(0, 60)}", f"c{rng.randint(0, 120)}") for _ in range(150)]
    df = spark.createDataFrame(memberships, "syn string, comp string")
    nodes = df.select(F.col("comp").alias("node")).distinct()
    got = {r.node: r.component for r in connected_components(nodes, star_edges(df, "syn", "comp")).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_syn = {}
    for s, c in memberships:
        find(c)
        by_syn.setdefault(s, []).append(c)
    for cs in by_syn.values():
        for c in cs[1:]:
            a, b = find(cs[0]), find(c)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for c in parent:
        groups.setdefault(find(c), set()).add(c)
    expected = {c: min(g) for g in groups.values() for c in g}
    assert got == expected


def test_states_of_batches_combine_whatever_is_repeated(spark, tmp_path):
    folder = str(tmp_path / "states")
    latest = lambda: {r.k: r.v for r in stored(spark, folder, "k int, v int").groupBy("k").agg(F.max("v").alias("v")).collect()}
    assert latest() == {}
    append(spark.createDataFrame([(i, i) for i in range(100)], "k int, v int"), folder)
    second = spark.createDataFrame([(i, 1000 + i) for i in range(0, 100, 10)], "k int, v int")
    for _ in range(2):
        append(second, folder)
        assert latest() == {i: (1000 + i if i % 10 == 0 else i) for i in range(100)}


def test_few_edges_stay_in_few_partitions(spark):
    from pathlib import Path
    from urllib.parse import urlparse

    from curalink.operators.graph import connected_components

    saved = lambda: {p for p in Path(urlparse(spark.sparkContext.getCheckpointDir()).path).glob("rdd-*")}
    settings = {"spark.sql.shuffle.partitions": "23", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    usual = {key: spark.conf.get(key) for key in settings}
    earlier = saved()
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        nodes = spark.range(60).withColumnRenamed("id", "node")
        chain = spark.range(59).selectExpr("id AS src", "id + 1 AS dst")
        assert {r.component for r in connected_components(nodes, chain).collect()} == {0}
    finally:
        for key, value in usual.items():
            spark.conf.set(key, value)
    files = sorted(len(list(folder.glob("part-*"))) for folder in saved() - earlier)
    assert len(files) > 2 and files[-2] == 1  # only the edges as given are in many
