"""Command line: run a full refresh or one named job.

    python -m starhouse refresh --source DIR --warehouse DIR [--profile rep_sales]
    python -m starhouse job NAME --source DIR --output DIR
    python -m starhouse list

Under ``spark-submit``, ship the package with ``--py-files`` and submit this
file with the same arguments. The session comes from the environment; on a
cluster set ``spark.checkpoint.dir`` to shared storage.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from starhouse import jobs
from starhouse.plans.layers import PROFILES
from starhouse.plans.refresh import refresh
from starhouse.sources import load_sources
from starhouse.sources.warehouse import Warehouse


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="starhouse")
    commands = parser.add_subparsers(dest="command", required=True)
    full = commands.add_parser("refresh", help="full warehouse refresh")
    full.add_argument("--source", required=True, help="folder of source Parquet tables")
    full.add_argument("--warehouse", required=True, help="warehouse folder on shared storage")
    full.add_argument("--profile", default="all_sales", choices=sorted(PROFILES))
    full.add_argument("--prefix", default="", help="prefix of the layer namespaces")
    one = commands.add_parser("job", help="run one named job and store its result")
    one.add_argument("name", choices=job_names())
    one.add_argument("--source", required=True)
    one.add_argument("--output", required=True, help="folder for the result as Parquet")
    commands.add_parser("list", help="list job names")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return 0
    spark = SparkSession.builder.appName(f"starhouse-{args.command}").getOrCreate()
    if args.command == "refresh":
        warehouse = Warehouse(spark, args.warehouse, args.prefix)
        counts = refresh(warehouse, load_sources(spark, args.source), PROFILES[args.profile])
        for row in counts.collect():
            print(f"{row.layer}.{row.table_name}\t{row.row_count}")
    else:
        getattr(jobs, args.name)(spark, args.source).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
