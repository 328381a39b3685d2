"""Command line: run one job over a data folder and print or save its result.

    python -m curalink JOB DATA_DIR [--set NAME=VALUE ...] [--show N]
    python -m curalink JOB DATA_DIR --out PATH [--format parquet|tsv|csv|html]

Parameters of a job (for example page, query, needles, style, key, phi, n)
are given with --set; values are read as JSON when they parse (numbers,
lists such as '["NCT0","EUCTR"]'), else as plain text.

--raw first loads a folder of downloaded files (with the subfolders registry, catalog,
ignore_list and code_list) into new tables of DATA_DIR.

--out writes to a new folder; one that exists is refused. Jobs whose result is
published as a file of its own layout are written in that layout.
"""

from __future__ import annotations

import argparse
import json

from functools import partial

from curalink.jobs import JOBS
from curalink.operators.states import exists
from curalink.plans.candidates import write_candidate_table
from curalink.plans.curation import write_ignore_list, write_missing_report
from curalink.plans.raw_load import load_tables
from curalink.plans.reports import write_html_rows
from curalink.plans.studies import write_interventions
from curalink.session import local_session
from curalink.sources.sinks import write_csv, write_parquet, write_tsv

#: Writers that fit every result of plain columns.
FORMATS = {"parquet": write_parquet, "tsv": write_tsv, "csv": partial(write_csv, header=True)}
#: Results with a published layout.
PUBLISHED = {
    ("candidate_table", "tsv"): write_candidate_table,
    ("missing_compounds", "tsv"): write_missing_report,
    ("ignore_list_proposals", "tsv"): write_ignore_list,
    ("trial_interventions", "csv"): write_interventions,
    ("candidate_html_rows", "html"): write_html_rows,
}


def parse_value(text: str):
    try:
        return json.loads(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="curalink")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="job parameter")
    parser.add_argument("--raw", metavar="FOLDER", help="load these raw files into DATA_DIR first")
    parser.add_argument("--out", help="write the result to this new folder")
    parser.add_argument("--format", choices=[*FORMATS, "html"], default="parquet", help="format of --out")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    args = parser.parse_args(argv)
    write = PUBLISHED.get((args.job, args.format)) or FORMATS.get(args.format)
    if write is None:
        parser.error(f"{args.job} has no {args.format} form")
    params = {}
    for item in args.set:
        name, _, value = item.partition("=")
        params[name] = parse_value(value)
    spark = local_session()
    if args.out and exists(spark, args.out):
        parser.error(f"{args.out} exists")
    if args.raw:
        load_tables(spark, args.raw, args.data_dir)
    df = JOBS[args.job](spark, args.data_dir, **params)
    if args.out:
        write(df, args.out)
    else:
        df.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
