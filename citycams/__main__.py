"""Command line: refresh or fold a warehouse, or run one job and write its result.

    python -m citycams refresh --landing <folder> --warehouse <folder> [--start D --end D] [--force]
    python -m citycams fold --warehouse <folder>
    python -m citycams run <job> --landing <folder> --output <folder>
    python -m citycams list

Submit it with ``spark-submit -m`` or run it where a Spark session can start;
``spark.checkpoint.dir`` must name a shared folder on a cluster.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from citycams.jobs import JOBS


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="citycams")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="load every table for a day range, then the cameras")
    refresh.add_argument("--landing", required=True)
    refresh.add_argument("--warehouse", required=True)
    refresh.add_argument("--start")
    refresh.add_argument("--end")
    refresh.add_argument("--force", action="store_true")
    fold = sub.add_parser("fold", help="fold the row versions of days that were loaded again, for faster reads")
    fold.add_argument("--warehouse", required=True)
    run = sub.add_parser("run", help="run one job and write its result as Parquet to a new folder")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--landing", required=True)
    run.add_argument("--output", required=True)
    sub.add_parser("list", help="list the jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return
    spark = SparkSession.builder.appName(f"citycams-{args.command}").config("spark.ui.enabled", "false").getOrCreate()
    if args.command == "refresh":
        from citycams.plans.warehouse_jobs import WarehouseLoader
        from citycams.sinks.warehouse import Warehouse

        loader = WarehouseLoader(spark, args.landing, Warehouse(spark, args.warehouse))
        loader.refresh(args.start, args.end, args.force).show(truncate=False)
    elif args.command == "fold":
        from citycams.schemas import WAREHOUSE_TABLES
        from citycams.sinks.warehouse import Warehouse

        warehouse = Warehouse(spark, args.warehouse)
        for spec in WAREHOUSE_TABLES:
            warehouse.fold(spec)
    else:
        JOBS[args.job](spark, args.landing).write.parquet(args.output)


if __name__ == "__main__":
    main()
