"""Run one job from the command line and store its result as Parquet.

    python -m dealflow marts.deal_mart --source /lake/raw --out /lake/marts/deal_mart

``JOB`` is ``<module>.<function>`` under ``dealflow.jobs``; the function takes
``(spark, source_dir)``. The session comes from ``spark-submit`` or the local
defaults; a cluster must set ``spark.checkpoint.dir`` to a shared folder.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from dealflow.sinks.tables import materialize


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run the job and store its result."""
    parser = argparse.ArgumentParser(prog="python -m dealflow", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="job as <module>.<function>, e.g. marts.deal_mart")
    parser.add_argument("--source", required=True, help="folder holding the raw tables as <name>.parquet")
    parser.add_argument("--out", required=True, help="table folder to store the result in (a new version)")
    args = parser.parse_args(argv)

    module_name, _, func_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"dealflow.jobs.{module_name}"), func_name)
    spark = SparkSession.builder.appName(f"dealflow {args.job}").getOrCreate()
    stored = materialize(job(spark, args.source), args.out)
    print(f"{args.job}: {stored.count()} rows stored under {args.out}")


if __name__ == "__main__":
    main()
