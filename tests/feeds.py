"""Small data folders with registry files, a catalog and records made up for a test."""

from __future__ import annotations

import datetime as dt
import json

from curalink.sources.catalog import CATALOG_HEADER

HEADER = b"ID\tTitle\tDrugs\tType\tCtl\tMA\tNotes\r"
FEED = "feed_file string, line_no bigint, line binary, snapshot_date date, fetched_at timestamp"


def day(n: int) -> dt.datetime:
    return dt.datetime(2020, 1, 1, 12) + dt.timedelta(days=n)


def feed_rows(name: str, snapshot: int, fetched: int, rows: list[bytes]) -> list[tuple]:
    """The lines of one registry file, header first."""
    return [(name, i + 1, line, day(snapshot).date(), day(fetched)) for i, line in enumerate([HEADER, *rows])]


def trial(code: str, drugs: str, title: bytes = b"t") -> bytes:
    return b"\t".join([f'<a href="u">{code}</a>'.encode(), title, drugs.encode(), b"Other", b"Y", b"N", b"\r"])


def catalog_rows(*compounds: dict[str, str]) -> list[tuple]:
    """A catalog export with one row per compound, given by header names."""
    quoted = lambda cells: ",".join('"' + c.replace('"', '""') + '"' if any(x in c for x in ',"') else c for c in cells)
    lines = [",,", ",,", ",,", quoted(CATALOG_HEADER), *(quoted([c.get(h, "") for h in CATALOG_HEADER]) for c in compounds)]
    return [("cat.csv", i + 1, line) for i, line in enumerate(lines)]


def record(response_id: int, trial_id: str, fetched: int, body, status: int = 200) -> tuple:
    return (response_id, trial_id, day(fetched), status, body if isinstance(body, str) else json.dumps(body))


def write_folder(spark, folder: str, feed=(), catalog=(), docs=(), fixes=(), ignored=(), codes=(), replies=()) -> str:
    tables = {
        "trial_feed_lines": (feed, FEED),
        "catalog_lines": (catalog, "export_file string, line_no bigint, line string"),
        "study_docs": (docs, "response_id bigint, trial_id string, fetched_at timestamp, http_status int, body string"),
        "spelling_fixes": (fixes, "wrong string, right string"),
        "ignore_lines": ([("i.tsv", i + 1, line) for i, line in enumerate(ignored)], "list_file string, line_no bigint, line string"),
        "code_list_lines": ([("c.csv", i + 1, line) for i, line in enumerate(codes)], "list_file string, line_no bigint, line string"),
        "cid_replies": (replies, "reply_id bigint, query_name string, fetched_at timestamp, http_status int, body string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(list(rows), schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
