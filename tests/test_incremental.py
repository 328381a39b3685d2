"""Persistent merges and streams reproduce the batch jobs: over the whole
table at once, over arrival batches that split files, after a restart, and
with a late file of an older snapshot."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from curalink import tables
from curalink.plans import candidates, curation, incremental, mention_audits, studies
from curalink.streaming import streams
from tests.feeds import FEED, catalog_rows, day, feed_rows, record, trial, write_folder
from tests.normalize import diff, spark_rows


@pytest.fixture(scope="module")
def tiny(data_root):
    return os.path.join(data_root, "sf0.001")


def same(a, b):
    ra, rb = spark_rows(a), spark_rows(b)
    assert ra == rb, diff(ra, rb)


def split_into_batches(spark, data_dir, name, order, parts=4):
    """Writes the table as `parts` files in the given order, oldest first."""
    out = tempfile.mkdtemp(prefix=f"curalink-src-{name}-")
    df = tables.read_table(spark, data_dir, name)
    rows = df.orderBy(*order).collect()
    for i in range(parts):
        chunk = rows[i * len(rows) // parts:(i + 1) * len(rows) // parts]
        staging = tempfile.mkdtemp(prefix="curalink-part-")
        spark.createDataFrame(chunk, df.schema).coalesce(1).write.mode("overwrite").parquet(f"{staging}/p")
        (path,) = glob.glob(f"{staging}/p/*.parquet")
        shutil.copy(path, f"{out}/batch{i:03d}.parquet")
        time.sleep(1.1)
    return out


def test_snapshot_merge_equals_batch_and_rerun_is_noop(spark, tiny):
    table = tempfile.mkdtemp(prefix="curalink-trials-")
    merged = incremental.registry_snapshot_merge(spark, tiny, table)
    registry = incremental.registry_ingest(tables.read_table(spark, tiny, tables.TRIAL_FEED_LINES))
    newest = registry.agg(F.max("snapshot_date")).first()[0]
    order = F.struct("snapshot_date", "feed_file", "line_no")
    plain = registry.filter("trial_id IS NOT NULL").groupBy("trial_id").agg(
        *[F.max_by(c, order).alias(c) for c in incremental.TRIAL_VALUES],
        F.min("snapshot_date").alias("first_seen"), F.max("snapshot_date").alias("last_seen"),
        (F.max("snapshot_date") == F.lit(newest)).alias("active"),
    )
    same(merged, plain)
    lines = tables.read_table(spark, tiny, tables.TRIAL_FEED_LINES)
    assert incremental.merge_registry_files(spark, lines, table) == 0


def test_candidate_merge_equals_flagship(spark, tiny):
    table = tempfile.mkdtemp(prefix="curalink-cands-")
    same(incremental.candidate_table_merge(spark, tiny, table), candidates.candidate_table(spark, tiny))
    # A rerun over the same files changes nothing.
    same(incremental.candidate_table_merge(spark, tiny, table), candidates.candidate_table(spark, tiny))


def test_streams_over_split_batches(spark, tiny):
    feed = split_into_batches(spark, tiny, "trial_feed_lines", [F.col("fetched_at"), F.col("feed_file"), F.col("line_no")])
    docs = split_into_batches(spark, tiny, "study_docs", [F.desc("fetched_at")])
    replies = split_into_batches(spark, tiny, "cid_replies", [F.desc("reply_id")])
    root = tempfile.mkdtemp(prefix="curalink-streams-")
    kw = {"pattern": "*.parquet", "max_files": 1}
    same(streams.cid_reply_stream(spark, tiny, f"{root}/cid", source=replies, **kw), curation.cid_lookup_table(spark, tiny))
    same(streams.study_docs_stream(spark, tiny, f"{root}/docs", source=docs, **kw), studies.all_trial_interventions(spark, tiny))
    expected = incremental.registry_snapshot_merge(spark, tiny, f"{root}/batch-trials")
    same(streams.registry_feed_stream(spark, tiny, f"{root}/trials", source=feed, **kw), expected)
    # A restart on the same checkpoint and state changes nothing.
    same(streams.registry_feed_stream(spark, tiny, f"{root}/trials", source=feed, **kw), expected)
    same(
        streams.mention_count_stream(spark, tiny, f"{root}/counts", source=feed, **kw),
        mention_audits.compound_trial_counts_by_snapshot(spark, tiny),
    )


def test_late_old_file_does_not_overwrite(spark, tiny):
    lines = tables.read_table(spark, tiny, tables.TRIAL_FEED_LINES)
    newest = lines.agg(F.max("snapshot_date")).first()[0]
    # Deliver the newest snapshot first and the older ones afterwards.
    reordered = lines.withColumn(
        "fetched_at", F.when(F.col("snapshot_date") == newest, F.col("fetched_at") - F.expr("INTERVAL 3650 DAYS")).otherwise(F.col("fetched_at"))
    )
    folder = tempfile.mkdtemp(prefix="curalink-late-")
    reordered.write.parquet(f"{folder}/trial_feed_lines.parquet")
    for name in ["catalog_lines", "spelling_fixes"]:
        tables.read_table(spark, tiny, name).write.parquet(f"{folder}/{name}.parquet")
    table = tempfile.mkdtemp(prefix="curalink-late-cands-")
    same(incremental.candidate_table_merge(spark, folder, table), candidates.candidate_table(spark, tiny))
    same(
        incremental.registry_snapshot_merge(spark, folder, tempfile.mkdtemp(prefix="curalink-late-trials-")),
        incremental.registry_snapshot_merge(spark, tiny, tempfile.mkdtemp(prefix="curalink-trials2-")),
    )


CATALOG = catalog_rows({"Compound Name": "Foo", "Drug Status": "Approved"}, {"Compound Name": "Bar"}, {"Compound Name": "Foo"}, {"Compound Name": "Café"})

#: Files in order of arrival, with the snapshot they belong to and their trials.
ARRIVALS = [
    ("a", 10, [trial("N1", "Foo"), trial("N2", "Bar")]),  # Foo twice in the catalog, Bar once: 3 rows
    ("b", 10, [trial("N3", "Bar"), trial("N4", "foo")]),  # foo is no exact name: 1 row
    ("old", 5, [trial("N9", "Foo, Bar")]),  # late file of an older snapshot: 0
    ("c", 20, [trial("N1", "Foo")]),  # Foo keeps its list, Bar loses its trials: 1
    ("late", 10, [trial("N5", "Foo")]),  # 0
    ("d", 20, [trial("N6", "Other")]),  # 0
    ("e", 30, []),  # a snapshot without trials takes Foo's away: 2
    ("f", 40, [trial("N7", "Bar, Bar")]),  # 1
]
CHANGES = {"a": 3, "b": 1, "old": 0, "c": 1, "late": 0, "d": 0, "e": 2, "f": 1}


def arrived(names: str) -> list:
    rows = [feed_rows(name, date, 100 + i, lines) for i, (name, date, lines) in enumerate(ARRIVALS) if name in names.split()]
    return [row for file in rows for row in [*file, *file[-1:]]]  # the last line of each file comes twice


def test_merge_log_counts_the_rows_that_each_file_changed(spark, tmp_path):
    every = " ".join(CHANGES)
    folder = write_folder(spark, str(tmp_path / "all"), arrived(every), CATALOG)
    log = incremental.candidate_table_merge_log(spark, folder, str(tmp_path / "table")).orderBy("applied_order").collect()
    assert [(r["feed_file"], r["rows_changed"]) for r in log] == list(CHANGES.items())
    assert [r["applied_order"] for r in log] == list(range(1, 9))


def test_each_delivery_alone_keeps_the_table_and_its_log(spark, tmp_path):
    table, seen = str(tmp_path / "table"), []
    for i, names in enumerate(["a", "b old", "late", "c", "c d", "e f"]):
        seen += names.split()
        folder = write_folder(spark, str(tmp_path / f"new{i}"), arrived(names), CATALOG)
        whole = write_folder(spark, str(tmp_path / f"whole{i}"), arrived(" ".join(seen)), CATALOG)
        same(incremental.candidate_table_merge(spark, folder, table), candidates.candidate_table(spark, whole))
        log = incremental.candidate_table_merge_log(spark, folder, table).collect()
        assert sorted(r["feed_file"] for r in log) == sorted(set(seen))
    assert {r["feed_file"]: r["rows_changed"] for r in log} == CHANGES | {"late": 2, "c": 3}  # this time late came before its snapshot was replaced


def test_a_stopped_merge_can_be_repeated(spark, tmp_path, monkeypatch):
    table, folder = str(tmp_path / "table"), write_folder(spark, str(tmp_path / "in"), arrived("a b"), CATALOG)
    append = incremental.append
    for last in ["slices", "rows"]:
        with monkeypatch.context() as stopped:

            def stop_after(states, path, *by):
                append(states, path, *by)
                if path.endswith(last):
                    raise InterruptedError

            stopped.setattr(incremental, "append", stop_after)
            with pytest.raises(InterruptedError):
                incremental.candidate_table_merge(spark, folder, table)
    same(incremental.candidate_table_merge(spark, folder, table), candidates.candidate_table(spark, folder))
    log = {r["feed_file"]: r["rows_changed"] for r in incremental.candidate_table_merge_log(spark, folder, table).collect()}
    assert log == {"a": 3, "b": 1}


def test_streams_take_back_what_a_late_byte_proves_wrong(spark, tmp_path):
    # Read as windows-1252, 0x80 to 0x9F are other characters than in ISO-8859-1, which
    # the byte 0x81 in the last line asks for.
    rows = feed_rows("a", 10, 1, [trial("N1", "Foo"), b"N\x932\tt\tBar\tOther\tY\tN\t\r", b"N3\t\x93\tFoo\tOther\tY\tN\t\r", trial("N4", "Foo", b"\x81")])
    folder = write_folder(spark, str(tmp_path / "in"), rows, CATALOG, [record(1, "N1", 3, {"a": 1})])
    source = str(tmp_path / "source")
    for i, part in enumerate([rows[:3], rows[3:4], rows[4:], rows[1:3]]):
        spark.createDataFrame(part, FEED).coalesce(1).write.parquet(f"{source}/part={i}")
    options = {"source": f"{source}/*", "max_files": 1}
    root = str(tmp_path / "state")
    got = streams.registry_feed_stream(spark, folder, f"{root}/trials", **options)
    same(got, incremental.registry_snapshot_merge(spark, folder))
    assert {r["trial_id"] for r in got.collect()} == {"N1", "N\x932", "N3", "N4"}
    same(streams.mention_count_stream(spark, folder, f"{root}/counts", **options), mention_audits.compound_trial_counts_by_snapshot(spark, folder))
    found = streams.trial_evidence_stream(spark, folder, f"{root}/evidence", {"trial_feed_lines": f"{source}/*"}, max_files=1).collect()
    assert {(r["compound_name"], r["trial_id"]) for r in found} == {("Foo", "N1"), ("Bar", "N\x932"), ("Foo", "N3"), ("Foo", "N4")}


def test_evidence_keeps_the_first_time_of_either_source(spark, tmp_path):
    uses = lambda *names: {"Arms": [{"InterventionType": "Drug", "InterventionName": n} for n in names]}
    feed = feed_rows("a", 10, 5, [trial("N1", "Foo, Baz"), trial("N2", "bar")]) + feed_rows("b", 20, 4, [trial("N1", "Foo")]) + feed_rows("c", 30, 9, [])
    docs = [
        record(1, "N1", 7, uses("FOO")), record(2, "N1", 6, uses("Foo", "Bar")), record(3, "N1", 8, uses()),
        record(4, "N3", 1, "{broken"), record(5, "N3", 2, uses("bar")), record(6, "N3", 1, uses("bar"), status=500),
    ]
    folder = write_folder(spark, str(tmp_path / "in"), feed, CATALOG, docs)
    want = {("Foo", "N1", day(4), day(6)), ("Bar", "N1", None, day(6)), ("Bar", "N2", day(5), None), ("Bar", "N3", None, day(2))}
    for _ in range(2):  # a restart finds nothing new
        assert {tuple(r) for r in streams.trial_evidence_stream(spark, folder, str(tmp_path / "state")).collect()} == want
