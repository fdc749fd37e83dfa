"""Command line: run the layered refresh, or any job, under spark-submit.

    spark-submit --py-files strata.zip strata/cli.py refresh --source-dir S \\
        --raw-dir R --bronze-dir B --silver-path P \\
        --gold-table db.revenue_by_state --gold-snapshots G
    spark-submit --py-files strata.zip strata/cli.py job revenue_by_state \\
        --source-dir S --output O

(``python -m strata.cli ...`` does the same with a local session.)

``job`` writes the job's result as Parquet to ``--output`` (replacing it).
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from strata.plans import (delivery_model, geo, gold, graph, ingest, marts, orders, quality, refresh,
                          reviews, sales, segments, silver, sketches)
from strata.session import build_session
from strata.streaming import jobs as streaming

Job = Callable[[SparkSession, str], DataFrame]


def available_jobs() -> dict[str, Job]:
    """Every ``*_job(spark, source_dir)`` function of the job modules, by name."""
    jobs: dict[str, Job] = {}
    for module in (silver, gold, ingest, quality, refresh, sales, orders, reviews, geo,
                   sketches, graph, segments, marts, delivery_model, streaming):
        for attr in dir(module):
            if attr.endswith("_job"):
                jobs[attr[: -len("_job")]] = getattr(module, attr)
    return jobs


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(prog="strata")
    commands = parser.add_subparsers(dest="command", required=True)

    ref = commands.add_parser("refresh", help="rebuild raw, bronze, silver and gold")
    ref.add_argument("--source-dir", required=True)
    ref.add_argument("--source-format", choices=("parquet", "csv"), default="parquet")
    ref.add_argument("--raw-dir", required=True)
    ref.add_argument("--bronze-dir", required=True)
    ref.add_argument("--silver-path", required=True)
    ref.add_argument("--gold-table", required=True)
    ref.add_argument("--gold-snapshots", required=True)
    ref.add_argument("--start-from", choices=refresh.STAGES, default="raw")

    run = commands.add_parser("job", help="run one job and store its result as Parquet")
    run.add_argument("name", choices=sorted(available_jobs()))
    run.add_argument("--source-dir", required=True)
    run.add_argument("--output", required=True)

    args = parser.parse_args(argv)
    spark = spark or build_session(app_name=f"strata-{args.command}")
    if args.command == "refresh":
        layers = refresh.Layers(args.source_dir, args.raw_dir, args.bronze_dir, args.silver_path,
                                args.gold_table, args.gold_snapshots, args.source_format)
        refresh.medallion_refresh(spark, layers, start_from=args.start_from).show()
    else:
        available_jobs()[args.name](spark, args.source_dir).write.mode("overwrite") \
            .parquet(args.output)


if __name__ == "__main__":
    main()
