"""Command-line runner: full rebuild, incremental refresh, block repair and streaming extraction.

    python -m nametrail rebuild <input folder> <warehouse folder>
    python -m nametrail refresh <input folder> <warehouse folder>
    python -m nametrail repair  <input folder> <warehouse folder>
    python -m nametrail stream  <input folder> <warehouse folder> <stream checkpoint folder>

Run it with ``spark-submit`` on a cluster (``spark.checkpoint.dir`` set to a
shared folder); it prints one line per published table with its row count.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from nametrail.plans import refresh, repairs
from nametrail.session import configure
from nametrail.sources.storage import Warehouse
from nametrail.sources.tables import Sources, stream_path
from nametrail.streaming import logs as streams


def _report(tables) -> None:
    for row in refresh.table_counts(tables).collect():
        print(f"{row.table_name}\t{row.row_count}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="nametrail", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("rebuild", "refresh", "repair", "stream"):
        cmd = sub.add_parser(name)
        cmd.add_argument("inputs", help="folder holding the raw tables")
        cmd.add_argument("warehouse", help="folder of published tables")
        if name == "stream":
            cmd.add_argument("checkpoint", help="stream checkpoint folder")
    args = parser.parse_args(argv)

    spark = configure(SparkSession.builder.appName(f"nametrail-{args.command}").getOrCreate())
    warehouse = Warehouse(spark, args.warehouse)
    if args.command == "rebuild":
        _report(refresh.rebuild_all(spark, args.inputs, warehouse))
    elif args.command == "refresh":
        _report(refresh.refresh_incremental(spark, args.inputs, warehouse))
    elif args.command == "repair":
        src = Sources(spark, args.inputs)
        _report({"changed_logs": repairs.repair_replaced_blocks(warehouse, src.logs, src.catalog)})
    else:
        catalog = Sources(spark, args.inputs).catalog
        query = streams.start_extract(spark, stream_path(args.inputs, "chain_logs"), catalog, warehouse, args.checkpoint)
        query.awaitTermination()
        _report({"raw_logs": warehouse.read("raw_logs")})


if __name__ == "__main__":
    main()
