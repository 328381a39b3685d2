"""Raw files of any size and content give back their lines and numbers. All files are
made up for the test."""

from __future__ import annotations

import random

import pytest

from curalink.plans import raw_load, reports
from curalink.sources.raw_files import raw_lines
from tests.feeds import catalog_rows, feed_rows, trial, write_folder
from tests.normalize import spark_rows

MARK = b"\xef\xbb\xbf"


def contents() -> dict[str, bytes]:
    rng = random.Random(8)
    pieces = [b"a\tb", b"\r", b'"', b"", b"\x81\xff", MARK, b"x" * 700, "é漢".encode(), b"\x00"]
    big = b"\n".join(b"".join(rng.choices(pieces, k=rng.randint(0, 3))) for _ in range(3000))
    return {
        "big.tsv": big, "with final.tsv": b"one\ntwo\n", "blank lines.tsv": b"\n\n\n", "empty.tsv": b"", "cr only.tsv": b"a\rb\r\nc\r",
        "marked.tsv": MARK + b"ID\tTitle\n1\t2\n", "marked, no end.tsv": MARK + b"x", "mark alone.tsv": MARK, "mark in a line of its own+.tsv": MARK + b"\na\nb", "mark inside.tsv": b"a\n" + MARK + b"b\n",
    }


@pytest.fixture
def small_splits(spark):
    names = ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"]
    before = [spark.conf.get(n) for n in names]
    for name, value in zip(names, ["5000b", "1b"]):
        spark.conf.set(name, value)
    yield
    for name, value in zip(names, before):
        spark.conf.set(name, value)


def test_lines_of_files_in_many_splits(spark, tmp_path, small_splits):
    for name, content in contents().items():
        (tmp_path / name).write_bytes(content)
    assert spark.read.text(str(tmp_path / "big.tsv"), lineSep="\n").rdd.getNumPartitions() > 20
    found = {(r["file"], r["line_no"]): bytes(r["line"]) for r in raw_lines(spark, str(tmp_path)).collect()}
    want = {}
    for name, content in contents().items():
        lines = content.split(b"\n")
        if lines[-1] == b"" or content == MARK:  # nothing follows the last LF, or the mark
            lines.pop()
        want |= {(name, i + 1): line for i, line in enumerate(lines)}
    assert found == want


def test_jobs_run_on_loaded_files(spark, tmp_path):
    feed = feed_rows("trials-2020-03-01-b000.tsv", 60, 61, [trial("N1", "Foo", b"\x93t\x94")])
    catalog = catalog_rows({"Compound Name": "Foo", "Other names": "Bär"})
    folder = write_folder(spark, str(tmp_path / "tables"), feed, catalog)
    for source, lines in {"registry": [r[2] for r in feed], "catalog": [r[2].encode() for r in catalog]}.items():
        name = {"registry": feed[0][0], "catalog": "cat.csv"}[source]
        (tmp_path / "raw" / source).mkdir(parents=True)
        (tmp_path / "raw" / source / name).write_bytes(b"\n".join(lines))
    loaded = str(tmp_path / "loaded")
    assert raw_load.load_tables(spark, str(tmp_path / "raw"), loaded) == ["trial_feed_lines", "catalog_lines"]
    spark.read.parquet(f"{folder}/spelling_fixes.parquet").write.parquet(f"{loaded}/spelling_fixes.parquet")
    assert spark_rows(reports.candidate_view(spark, loaded)) == spark_rows(reports.candidate_view(spark, folder))
    dates = spark.read.parquet(f"{loaded}/trial_feed_lines.parquet").select("snapshot_date").distinct().collect()
    assert [r[0].isoformat() for r in dates] == ["2020-03-01"]
    with pytest.raises(FileNotFoundError):
        raw_load.raw_file_load(spark, str(tmp_path / "tables"))
