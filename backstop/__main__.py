"""Command line for scheduled runs: ``python -m backstop ...`` locally, or
``spark-submit --py-files backstop.zip backstop/__main__.py ...`` on a cluster.

    python -m backstop report   --source DIR --target PATH [--date D] [--rules dataframe|sql]
                                [--mode append|replace_dates]
    python -m backstop report   [--source DIR] --jdbc-url URL [--jdbc-table NAME] [--jdbc-user U]
                                [--jdbc-driver CLASS] [--jdbc-option NAME=VALUE ...] [--date D]
    python -m backstop backfill --source DIR --target PATH --first D --last D
    python -m backstop ingest-feed --landing DIR --target PATH --checkpoint PATH [--glob G] [--continuous]

``report`` defaults the report date to today and rejects anything but an ISO
date; every run appends (a rerun for the same date appends again) unless
``--mode replace_dates`` is given.  With ``--jdbc-url`` the report goes to that
database; without ``--source`` its input comes from there too.  The password is
read from the environment variable ``BACKSTOP_JDBC_PASSWORD``, so it never shows
in a list of processes.
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark.sql import SparkSession

from backstop.config import DATAFRAME_RULES, SQL_RULES
from backstop.functions.dates import resolve_report_date
from backstop.plans import report, runs
from backstop.session import tune
from backstop.sources.tables import Sources
from backstop.streaming import ingest


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="backstop", description="Guarantor exposure jobs on Spark.")
    sub = p.add_subparsers(dest="command", required=True)

    r = sub.add_parser("report", help="compute the exposure report for one date and write it")
    r.add_argument("--source", help="folder with txn_ledger, receiver_registry, fx_rates (default: the JDBC database)")
    r.add_argument("--target", help="Parquet folder partitioned by partition_date")
    r.add_argument("--date", default=None, help="report date YYYY-MM-DD (default: today)")
    r.add_argument("--rules", choices=["dataframe", "sql"], default="dataframe")
    r.add_argument("--mode", choices=["append", "replace_dates"], default="append")
    r.add_argument("--jdbc-url", help="append to this JDBC database instead of a Parquet folder")
    r.add_argument("--jdbc-table", default="guarantees")
    r.add_argument("--jdbc-user")
    r.add_argument("--jdbc-driver", help="class of the JDBC driver")
    r.add_argument("--jdbc-option", action="append", default=[], metavar="NAME=VALUE", help="further option of Spark's JDBC source")

    b = sub.add_parser("backfill", help="resumable report backfill for every month-end in a range")
    b.add_argument("--source", required=True)
    b.add_argument("--target", required=True)
    b.add_argument("--first", required=True)
    b.add_argument("--last", required=True)

    f = sub.add_parser("ingest-feed", help="ingest landing files of the transaction feed as a stream")
    f.add_argument("--landing", required=True)
    f.add_argument("--target", required=True)
    f.add_argument("--checkpoint", required=True)
    f.add_argument("--glob", default=None)
    f.add_argument("--continuous", action="store_true", help="keep running instead of stopping when caught up")
    return p


def _connection(args: argparse.Namespace) -> dict[str, str]:
    """The settings of the JDBC connection that were given."""
    named = {"user": args.jdbc_user, "password": os.environ.get("BACKSTOP_JDBC_PASSWORD"), "driver": args.jdbc_driver}
    return {k: v for k, v in named.items() if v} | dict(o.split("=", 1) for o in args.jdbc_option)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"backstop-{args.command}").getOrCreate()
    tune(spark)
    if args.command == "report":
        d = resolve_report_date(args.date)
        sql = args.rules == "sql"
        if not (args.source or args.jdbc_url):
            raise SystemExit("report needs --source or --jdbc-url")
        if not args.source:
            if args.target or sql:
                raise SystemExit("a report from the database is appended there under the DataFrame rules: leave out --target and --rules")
            runs.report_from_database(spark, args.jdbc_url, d, _connection(args), args.jdbc_table)
            print(f"report {d} written")
            return 0
        s = Sources(spark, args.source)
        if args.jdbc_url:
            rows = (report.guarantee_report_sql(spark, s.ledger, s.registry, s.rates, d) if sql
                    else report.guarantee_report(s.ledger, s.registry, s.rates, d, DATAFRAME_RULES))
            runs.append_report_jdbc(rows, args.jdbc_url, args.jdbc_table, _connection(args))
        elif args.target:
            runs.run_report(s.ledger, s.registry, s.rates, args.target, d, SQL_RULES if sql else DATAFRAME_RULES,
                            args.mode, sql_statement=sql)
        else:
            raise SystemExit("report needs --target or --jdbc-url")
        print(f"report {d} written")
    elif args.command == "backfill":
        s = Sources(spark, args.source)
        done = runs.backfill_reports(spark, s.ledger, s.registry, s.rates, args.target, args.first, args.last)
        print(f"backfilled {len(done)} dates: {', '.join(done)}")
    elif args.command == "ingest-feed":
        q = ingest.ingest_feed(spark, args.landing, args.target, args.checkpoint, args.glob,
                               available_now=not args.continuous)
        if q is not None and args.continuous:
            q.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
