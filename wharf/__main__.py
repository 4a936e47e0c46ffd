"""Run one job and write its result: ``python -m wharf <module>.<job> <input> <output>``.

``<module>`` is a module of ``wharf.plans`` (for example ``usage``), ``<job>``
a function of it taking (spark, input folder).  The result is written as
Parquet (or ``--format csv|json|orc``) to ``<output>``, which must not exist.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m wharf", description=__doc__)
    parser.add_argument("job", help="module.function below wharf.plans, e.g. usage.quota_crossings")
    parser.add_argument("input", help="dataset or stage folder the job reads")
    parser.add_argument("output", help="folder to write the result to")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json", "orc"])
    args = parser.parse_args(argv)
    module_name, _, func_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"wharf.plans.{module_name}"), func_name)
    spark = SparkSession.builder.appName(f"wharf {args.job}").getOrCreate()
    writer = job(spark, args.input).write.format(args.format)
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.save(args.output)
    spark.stop()


if __name__ == "__main__":
    main()
