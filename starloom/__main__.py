"""Command line: run the load against a warehouse root.

    spark-submit -m starloom refresh [--source <folder>] --warehouse <root>
    python -m starloom initial [--source <folder>] --warehouse <root>
    python -m starloom feed --feed <folder> --warehouse <root> [--lenient]

``--source`` names a folder holding ``car_sales.parquet``; without it, sales come
from the warehouse's own source table, which ``feed`` fills. ``--warehouse`` is the
root of the versioned tables. A warehouse without a control table starts with
no mark; ``--seed`` adopts ``load_marks`` and the ``dim_*`` tables of the
source folder as its first versions.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from starloom.plans.feed import load_feed, read_loaded_source
from starloom.plans.refresh import initial_load, refresh_star, seed_state
from starloom.schema import DIMENSIONS
from starloom.sources.store import Warehouse
from starloom.sources.tables import read_control, read_dimension, read_source, read_table


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="starloom")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("refresh", "initial"):
        p = sub.add_parser(name)
        p.add_argument("--source")
        p.add_argument("--warehouse", required=True)
        p.add_argument("--seed", action="store_true")
        p.add_argument("--fact-mode", default="append", choices=["append", "rebuild", "merge"])
    p = sub.add_parser("feed")
    p.add_argument("--feed", required=True)
    p.add_argument("--warehouse", required=True)
    p.add_argument("--lenient", action="store_true")
    args = parser.parse_args(argv)
    if getattr(args, "seed", False) and not args.source:
        parser.error("--seed needs --source")

    spark = SparkSession.builder.appName(f"starloom-{args.command}").getOrCreate()
    wh = Warehouse(spark, args.warehouse)
    if args.command == "feed":
        loaded = load_feed(read_table(spark, args.feed, "car_sales_feed"), wh, strict=not args.lenient)
        print(json.dumps({"loaded_rows": loaded.count()}))
        return
    if args.seed:
        seed_state(wh, read_control(spark, args.source),
                   {s.name: read_dimension(spark, args.source, s) for s in DIMENSIONS})
    source = read_source(spark, args.source) if args.source else read_loaded_source(wh)
    result = (initial_load(source, wh) if args.command == "initial"
              else refresh_star(source, wh, fact_mode=args.fact_mode))
    print(json.dumps({"lo": result.lo, "hi": result.hi, "batch": result.batch, "wrote": result.wrote,
                      "fact_rows": result.fact.count() if result.fact is not None else 0}))


if __name__ == "__main__":
    main()
