"""Command line: run warehouse jobs against a warehouse root.

    python -m starforge refresh --source DIR --root DIR
    python -m starforge resume --root DIR
    python -m starforge inventory --root DIR
    python -m starforge quality --root DIR --out DIR
    python -m starforge merge --root DIR --changes DIR
    python -m starforge stream --landing DIR --state DIR
    python -m starforge monitor --landing DIR --state DIR

Uses the active Spark configuration (``spark-submit`` options or
``spark-defaults.conf``); ``--local`` starts a local session instead.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from starforge.plans import changes, loads
from starforge.plans.quality_checks import quality_suite_after_refresh
from starforge.session import local_session
from starforge.sources.schemas import SALES_CHANGES, struct
from starforge.sources.store import TableStore
from starforge.streaming import changes as streams


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="starforge", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=["refresh", "resume", "inventory", "quality", "merge", "stream", "monitor"])
    parser.add_argument("--root", help="warehouse root folder")
    parser.add_argument("--source", help="folder of <table>.csv extracts (refresh)")
    parser.add_argument("--out", help="folder for quality check results (quality)")
    parser.add_argument("--changes", help="folder of change-feed Parquet files (merge)")
    parser.add_argument("--landing", help="folder the change files arrive in (stream, monitor)")
    parser.add_argument("--state", help="folder for stream checkpoints and results (stream, monitor)")
    parser.add_argument("--local", action="store_true", help="run in a local session")
    args = parser.parse_args(argv)
    needed = {"merge": ("root", "changes"), "stream": ("landing", "state"), "monitor": ("landing", "state")}
    for option in needed.get(args.job, ("root",)):
        if not getattr(args, option):
            parser.error(f"{args.job} needs --{option}")
    spark = local_session() if args.local else SparkSession.builder.appName("starforge").getOrCreate()
    if args.job == "merge":
        feed = spark.read.schema(struct(SALES_CHANGES)).parquet(args.changes)
        result = loads.audit_frame(spark, changes.apply_sales_changes(TableStore(spark, args.root), feed, loads.new_run_id()))
    elif args.job == "stream":
        streams.stream_sales_changes(spark, args.landing, args.state)
        result = TableStore(spark, args.state).log().select("run_id", "table_name", "row_count", "status")
    elif args.job == "monitor":
        streams.monitor_daily_changes(spark, args.landing, args.state)
        result = streams.daily_counts_table(spark, args.state)
    elif args.job == "refresh":
        if not args.source:
            parser.error("refresh needs --source")
        result = loads.refresh_warehouse(spark, args.source, args.root)
    elif args.job == "resume":
        result = loads.resume_refresh(spark, args.root)
    elif args.job == "inventory":
        result = loads.table_inventory(spark, args.root)
    else:
        if not args.out:
            parser.error("quality needs --out")
        result = quality_suite_after_refresh(spark, args.root, args.out)
    result.show(100, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
