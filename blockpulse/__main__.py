"""Command-line entry point for the whole jobs.

    python -m blockpulse ledger <tables_dir> <out_dir>
    python -m blockpulse fraud <tables_dir> <out_dir> [--small 1.0] [--large 500.0] [--timeout 60]
    python -m blockpulse ledger-stream <feed_dir> <out_dir>
    python -m blockpulse fraud-stream <feed_dir> <out_dir>

The session comes from ``SparkSession.builder.getOrCreate()``, so cluster
settings (master, ``spark.checkpoint.dir``, memory) are given to
``spark-submit`` as usual.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from blockpulse.plans import fraud as fraud_plans
from blockpulse.plans import jobs
from blockpulse.session import configure
from blockpulse.streaming import fraud as fraud_stream
from blockpulse.streaming import ledger as ledger_stream


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="blockpulse", description="Run a blockpulse job.")
    parser.add_argument("job", choices=["ledger", "fraud", "ledger-stream", "fraud-stream"])
    parser.add_argument("source", help="folder holding the input tables (or landing feed files)")
    parser.add_argument("out", help="folder for the job's outputs")
    parser.add_argument("--small", type=float, default=1.0, help="small-amount threshold (fraud)")
    parser.add_argument("--large", type=float, default=500.0, help="large-amount threshold (fraud)")
    parser.add_argument("--timeout", type=float, default=60.0, help="timer length in seconds (fraud)")
    args = parser.parse_args(argv)

    spark = configure(SparkSession.builder.appName(f"blockpulse-{args.job}").getOrCreate())
    if args.job == "ledger":
        result = jobs.ledger_analytics(spark, args.source, args.out)
    elif args.job == "fraud":
        result = fraud_plans.fraud_detection(
            spark, args.source, f"{args.out}/alerts", args.small, args.large, args.timeout
        )
    elif args.job == "ledger-stream":
        result = ledger_stream.ledger_analytics_stream(spark, args.source, args.out)
    else:
        result = fraud_stream.fraud_detection_stream(spark, args.source, args.out)
    print(f"{args.job}: {result.count()} rows")


if __name__ == "__main__":
    main()
