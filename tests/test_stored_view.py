"""Pages and searches of a stored view equal those of the view itself. All rows are made
up for the test."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from curalink.plans import reports, stored_view
from tests.feeds import catalog_rows, feed_rows, trial, write_folder
from tests.normalize import spark_rows

QUERIES = ["", "  ", "covid approved", "a", "ab", "abc", "ABC b", "100%", "%", "_", "é", "b éab", "zzz", "cab abc bca"]


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcé%_ ") for _ in range(rng.randint(0, 9)))
    compounds = [{"Compound Name": f"c{i}", "Drug Status": rng.choice(["", "Approved", "approved", "Phase 2"]), "Mechanism": word(), "Human Target": word()} for i in range(230)]
    folder = str(tmp_path_factory.mktemp("view"))
    data = write_folder(spark, f"{folder}/in", feed_rows("a", 1, 1, [trial("N1", "c1, c5, c100")]), catalog_rows(*compounds, {"Compound Name": "x", "Mechanism": "100% abc"}))
    with pytest.MonkeyPatch.context() as small:
        small.setattr(stored_view, "RANGE_ROWS", 40)
        small.setattr(stored_view, "PIECE_CHARS", 5)  # so that words lie across pieces
        stored_view.store_view(reports.candidate_view(spark, data), f"{folder}/stored")
        yield data, f"{folder}/stored"


@pytest.mark.parametrize("page, size", [(0, 25), (1, 25), (3, 39), (9, 25), (10, 25), (0, 1000)])
def test_pages(spark, stored, page, size):
    data, folder = stored
    found = stored_view.stored_page(spark, folder, page, size)
    assert spark_rows(found) == spark_rows(reports.candidate_page(spark, data, page, size))


def test_a_late_page_reads_its_range_only(spark, stored):
    scan = stored_view.stored_page(spark, stored[1], 8, 25)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*range#\d+L? = 5", scan) and "GreaterThanOrEqual(number,200)" in scan


@pytest.mark.parametrize("query", QUERIES)
def test_searches(spark, stored, query):
    data, folder = stored
    assert spark_rows(stored_view.stored_search(spark, folder, query)) == spark_rows(reports.candidate_search(spark, data, query))


def test_long_texts_are_indexed_in_short_pieces(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choice("abcdefé😀\n ") for _ in range(n)) for n in (0, 2, 3, 255, 256, 257, 258, 513, 40_000)]
    rows = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "i int, text string")
    cut = rows.select("i", F.explode(stored_view.pieces(F.col("text"))).alias("piece"))
    assert cut.agg(F.max(F.length("piece"))).first()[0] == stored_view.PIECE_CHARS + 2
    found = {(r.i, r.gram) for r in cut.select("i", F.explode(stored_view.grams(F.col("piece"))).alias("gram")).collect()}
    assert found == {(i, text[at : at + 3]) for i, text in enumerate(texts) for at in range(len(text) - 2)}
