"""Command-line entry points for ``spark-submit``.

Each job takes its table folder, its output location and one JSON argument,
the way the jobs are submitted by a scheduler:

    spark-submit tidemark/jobs.py order-refresh /data/orders s3a://wh/orders_flat_ \\
        '{"extract_date": "2025-12-19 18:41:07"}' --run-date 2025-12-26
    spark-submit tidemark/jobs.py order-refresh /data/orders s3a://wh/orders_flat_ --watermark
    spark-submit tidemark/jobs.py weekly-refresh warehouse s3a://wh/orders_flat_ \\
        --run-time 2026-01-02T12:15:00 --history s3a://wh/orders_flat_2025-12-26
    spark-submit tidemark/jobs.py employee-export /data/staff s3a://out/emp "$(cat args.json)"

where args.json holds {"dep_list": "'OP','FI'"}.

The session (cluster, memory, shuffle partitions, ``spark.checkpoint.dir``)
comes from ``spark-submit``; failures raise and end the job with an error.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from tidemark.plans.employee_export import export_employees
from tidemark.plans.order_refresh import load_order_inputs, refresh, run_order_job
from tidemark.plans.weekly_runs import run_week
from tidemark.sources.tables import read_table


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidemark")
    jobs = parser.add_subparsers(dest="job", required=True)
    order = jobs.add_parser("order-refresh", help="incremental order load into a dated snapshot")
    order.add_argument("tables_dir")
    order.add_argument("prefix", help="snapshot directory prefix; the run date is appended")
    order.add_argument("args", nargs="?", help='JSON argument {"extract_date": "..."}')
    order.add_argument("--watermark", action="store_true",
                       help="derive the cutoff from the loaded orders instead of the argument")
    order.add_argument("--merge", choices=["upsert", "append"], default="upsert")
    order.add_argument("--run-date", type=dt.date.fromisoformat, default=dt.date.today())
    week = jobs.add_parser("weekly-refresh", help="order load on catalog tables that the next week continues")
    week.add_argument("database", help="holds order_feed, region_map, orders_loaded and orders_flat")
    week.add_argument("prefix", help="snapshot directory prefix; the run date is appended")
    week.add_argument("--run-time", type=dt.datetime.fromisoformat, default=dt.datetime.now())
    week.add_argument("--history", help="last week's snapshot directory; without it the table orders_flat")
    week.add_argument("--cutoff", help="repeat a finished run with the cutoff that it printed")
    export = jobs.add_parser("employee-export", help="export staff of the listed departments")
    export.add_argument("tables_dir")
    export.add_argument("out_dir")
    export.add_argument("args", help='JSON argument {"dep_list": "\'OP\',\'FI\'"}')
    opts = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tidemark-{opts.job}").getOrCreate()
    if opts.job == "order-refresh":
        inputs = load_order_inputs(spark, opts.tables_dir)
        if opts.watermark:
            run = refresh(inputs, opts.prefix, opts.run_date, merge=opts.merge)
        elif opts.args is None:
            parser.error("give the JSON argument or --watermark")
        else:
            run = run_order_job(inputs, opts.args, opts.prefix, opts.run_date, opts.merge)
        print(f"cutoff={run.cutoff} delta_rows={run.delta_rows} path={run.path}")
    elif opts.job == "weekly-refresh":
        run = run_week(spark, opts.database, opts.prefix, opts.run_time, opts.history, opts.cutoff)
        print(f"cutoff={run.cutoff} delta_rows={run.delta_rows} path={run.path}")
    else:
        path = export_employees(read_table(spark, opts.tables_dir, "employees"), opts.args,
                                opts.out_dir)
        print(f"path={path}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
