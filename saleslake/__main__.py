"""Command line: run a job on paths given as arguments.

  python -m saleslake etl SRC DST [--format csv|parquet] [--quarantine DIR]
  python -m saleslake landing-etl LANDING_TABLE DST QUARANTINE
  python -m saleslake validate TABLE SUITES_TABLE SUITE_NAME
  python -m saleslake validate FILE.csv SUITE.json
  python -m saleslake train-category ETL_OUTPUT MODEL_DIR [--run DIR]
  python -m saleslake score REQUESTS_TABLE MODEL_DIR OUT_DIR
  python -m saleslake refresh LANDING_TABLE REQUESTS_TABLE OUT_DIR
  python -m saleslake work-cycle STATE_DIR
  python -m saleslake report NAME FOLDER [OUT_DIR]

Sessions get the recommended settings of saleslake.config; on a cluster the
master and spark.checkpoint.dir come from spark-submit.
"""

from __future__ import annotations

import argparse
import datetime as dt
import logging
import sys

from .config import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="saleslake")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("etl")
    p.add_argument("src"), p.add_argument("dst")
    p.add_argument("--format", default="csv", choices=["csv", "parquet"])
    p.add_argument("--quarantine")
    p = sub.add_parser("landing-etl")
    p.add_argument("landing"), p.add_argument("dst"), p.add_argument("quarantine")
    p = sub.add_parser("validate")
    p.add_argument("table"), p.add_argument("suites"), p.add_argument("suite", nargs="?")
    p = sub.add_parser("train-category")
    p.add_argument("table"), p.add_argument("model"), p.add_argument("--run")
    p = sub.add_parser("score")
    p.add_argument("requests"), p.add_argument("model"), p.add_argument("out")
    p = sub.add_parser("refresh")
    p.add_argument("landing"), p.add_argument("requests"), p.add_argument("out")
    p = sub.add_parser("work-cycle")
    p.add_argument("state")
    p = sub.add_parser("report")
    p.add_argument("name"), p.add_argument("folder"), p.add_argument("out", nargs="?")
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    spark = build_session(app_name=f"saleslake-{args.command}")
    if args.command == "etl":
        from .plans.etl import sales_etl
        sales_etl(spark, args.src, args.dst, fmt=args.format, quarantine=args.quarantine)
    elif args.command == "landing-etl":
        from .plans.etl import landing_etl
        landing_etl(spark, spark.read.parquet(args.landing), args.dst, args.quarantine)
    elif args.command == "validate":
        from .operators.quality import suite_checks, validate
        from .sources.filechecks import read_suite
        from .sources.files import read_csv
        table = (read_csv(spark, args.table, multiline=True) if args.table.endswith(".csv")
                 else spark.read.parquet(args.table))
        checks = (suite_checks(spark.read.parquet(args.suites), args.suite) if args.suite
                  else read_suite(spark, args.suites))
        report = validate(table, checks).collect()  # one row per check
        for row in report:
            print(row.asDict())
        return 0 if all(row.success for row in report) else 1
    elif args.command == "train-category":
        from .plans.models import train
        train(spark, spark.read.parquet(args.table), "category", "revenue", "revenue", args.model, args.run).show()
    elif args.command == "score":
        from .plans.models import score_requests
        score_requests(spark, spark.read.parquet(args.requests), args.model, args.out)
    elif args.command == "refresh":
        from .plans.refresh import refresh
        refresh(spark, spark.read.parquet(args.landing), spark.read.parquet(args.requests), args.out).show()
    elif args.command == "work-cycle":
        from .plans.worklog import saved_work, saved_work_cycle
        taken = saved_work_cycle(*saved_work(spark, args.state), dt.datetime.now())
        print(f"{taken} item(s) completed")
    elif args.command == "report":
        from . import queries
        df = getattr(queries, args.name)(spark, args.folder)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
