"""Command line: run a job or one query.

    python -m fhirlake batch-run --bundles PATH --out DIR --date 2025-04-01
    python -m fhirlake quality --tables DIR --out DIR --date 2025-04-01
    python -m fhirlake query condition_prevalence --tables DIR [--show 20]
    python -m fhirlake queries

``--master`` is only for local runs; on a cluster ``spark-submit`` sets it.
"""

from __future__ import annotations

import argparse
import inspect

from fhirlake.plans import entrypoints, jobs
from fhirlake.session import build_session


def _query_names() -> list[str]:
    return sorted(
        n
        for n, f in vars(entrypoints).items()
        if inspect.isfunction(f)
        and not n.startswith("_")
        and f.__module__ == entrypoints.__name__
        and list(inspect.signature(f).parameters)[:2] == ["spark", "folder"]
    )


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(prog="fhirlake")
    ap.add_argument("--master", default=None)
    sub = ap.add_subparsers(dest="cmd", required=True)
    b = sub.add_parser("batch-run", help="bundle lines -> tables, report, warehouse, analyses")
    b.add_argument("--bundles", required=True, help="Parquet bundle lines or NDJSON files")
    b.add_argument("--ndjson", action="store_true", help="read --bundles as NDJSON text")
    b.add_argument("--out", required=True)
    b.add_argument("--date", required=True, help="report generation date")
    b.add_argument("--database", default=None)
    q = sub.add_parser("quality", help="grade a folder of tables and write the JSON report")
    q.add_argument("--tables", required=True)
    q.add_argument("--out", required=True)
    q.add_argument("--date", required=True)
    r = sub.add_parser("query", help="run one query over a folder of tables and show it")
    r.add_argument("name", choices=_query_names())
    r.add_argument("--tables", required=True)
    r.add_argument("--show", type=int, default=20)
    sub.add_parser("queries", help="list query names")
    args = ap.parse_args(argv)

    if args.cmd == "queries":
        print("\n".join(_query_names()))
        return
    spark = build_session(args.master)
    if args.cmd == "batch-run":
        read = jobs.read_ndjson_lines if args.ndjson else jobs.read_bundle_lines
        jobs.batch_run(spark, read(spark, args.bundles), args.out, args.date, args.database).show(
            100, truncate=False
        )
    elif args.cmd == "quality":
        report, tally = jobs.quality_report(spark, args.tables, args.out, args.date)
        report.show(100, truncate=False)
        tally.show()
    else:
        getattr(entrypoints, args.name)(spark, args.tables).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
