"""Command line: run the warehouse jobs with ``spark-submit -m tessera`` or ``python -m tessera``.

Commands:

``refresh EXTRACTS WAREHOUSE``
    Full refresh from CSV extracts (``EXTRACTS/<table>.csv``) into the
    run-versioned warehouse at ``WAREHOUSE``; prints the fifteen table counts.
``query NAME RAW [--out PATH]``
    Run one named query over a folder of raw Parquet tables; show it, or
    write it as Parquet to ``--out``.
``log WAREHOUSE``
    Show the warehouse's run log.

The Spark session is taken from the environment (``spark-submit`` options,
``spark-defaults.conf``), so cluster settings stay outside the code.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from . import queries
from .plans import loads, updates
from .settings import DEFAULT_AS_OF
from .sources.warehouse import Warehouse


def _query_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(queries).items()
        if inspect.isfunction(fn)
        and not name.startswith("_")
        and fn.__module__ == queries.__name__
        and name not in {"raw_tables", "silver_tables", "star_schema"}
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tessera", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="full refresh from CSV extracts")
    refresh.add_argument("extracts")
    refresh.add_argument("warehouse")
    refresh.add_argument("--as-of", default=DEFAULT_AS_OF)
    query = sub.add_parser("query", help="run one named query over raw Parquet tables")
    query.add_argument("name", choices=_query_names())
    query.add_argument("raw")
    query.add_argument("--out", help="write all rows to this folder; without it, the first 50 are shown")
    log = sub.add_parser("log", help="show the run log")
    log.add_argument("warehouse")
    log.add_argument("--run", help="only this run")
    log.add_argument("--rows", type=int, default=200, help="newest records to show")
    log.add_argument("--out", help="write all records to this folder instead")
    old = sub.add_parser("superseded", help="list stored table copies that readers no longer use")
    old.add_argument("warehouse")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tessera-{args.command}").getOrCreate()
    if args.command == "refresh":
        warehouse = Warehouse(spark, args.warehouse)
        loads.load_warehouse(spark, args.extracts, warehouse, args.as_of).show(truncate=False)
        updates.publish_gold_names(warehouse)
    elif args.command == "superseded":
        rows = Warehouse(spark, args.warehouse).superseded_runs()
        rows.orderBy("run", "layer", "table_name").show(rows.count(), truncate=False)
    elif args.command == "query":
        df = getattr(queries, args.name)(spark, args.raw)
        if args.out:
            df.write.mode("errorifexists").parquet(args.out)
        else:
            df.show(50, truncate=False)
    else:
        rows = Warehouse(spark, args.warehouse).run_log().orderBy(F.desc("finished_at"))
        rows = rows.where(F.col("run_id") == args.run) if args.run else rows
        if args.out:
            rows.write.mode("errorifexists").parquet(args.out)
        else:
            rows.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
